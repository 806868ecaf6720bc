"""Score rows with a fitted forest, many rows at a time.

Each tree is laid out as a full binary tree, and each input as its rank among the forest's thresholds.
So a batch of rows goes down a tree in a few comparisons of whole columns. The probabilities are
those of MLlib's ``RandomForestClassificationModel.transform``, to the last digit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.operators.explain import forest_nodes
from riskscope.schema import FEATURES_COL

_DEEPEST = 12  # trees laid out in full; MLlib scores with deeper ones
_FEW_NODES = 16  # of a level; these are compared one by one, more by lookup


@dataclass
class Votes:
    """Trees in lines, their nodes numbered level by level. A row goes right if its input's rank is over
    ``last``. Below a leaf all rows go left. ``shares``: by tree, class and place in the lowest level."""

    edges: list[np.ndarray]
    feature: np.ndarray
    last: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, trees: dict[int, dict[int, dict]], n_features: int, n_classes: int, depth: int) -> Votes:
        splits = [n["split"] for nodes in trees.values() for n in nodes.values() if n["leftChild"] >= 0]
        edges = [np.unique([s["leftCategoriesOrThreshold"][0] for s in splits if s["featureIndex"] == f])
                 for f in range(n_features)]
        size = (len(trees), 2 ** depth - 1)
        made = cls(edges, np.zeros(size, int), np.full(size, np.iinfo(np.int32).max),
                   np.zeros((len(trees), n_classes, 2 ** depth)))
        for t, number in enumerate(sorted(trees)):
            nodes, todo = trees[number], [(0, 0, 0)]
            while todo:
                at, level, place = todo.pop()
                node = nodes[at]
                if node["leftChild"] < 0:
                    stats = np.array(node["impurityStats"])
                    made.shares[t, :, place << (depth - level)] = stats / (stats.sum() or 1)
                    continue
                f, (threshold,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
                made.feature[t, 2 ** level - 1 + place] = f
                made.last[t, 2 ** level - 1 + place] = np.searchsorted(edges[f], threshold)
                todo += [(node["leftChild"], level + 1, 2 * place), (node["rightChild"], level + 1, 2 * place + 1)]
        return made

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """A line for each of ``rows``, a column for each class."""
        most = max(len(e) for e in self.edges)
        ranks = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(self.edges)]).astype(
            np.uint8 if most < 256 else np.int32)
        depth, every = self.shares.shape[2].bit_length() - 1, np.arange(len(rows))
        votes = np.zeros((self.shares.shape[1], len(rows)))
        for feature, last, shares in zip(self.feature, self.last, self.shares):
            place = np.zeros(len(rows), np.uint8 if depth <= 8 else np.int32)
            for level in range(depth):
                first, n = 2 ** level - 1, 2 ** level
                if n <= _FEW_NODES:
                    right = np.zeros(len(rows), bool)
                    for k in range(n):
                        if last[first + k] < most:
                            right |= (place == k) & (ranks[feature[first + k]] > int(last[first + k]))
                else:
                    at = first + place.astype(np.int64)
                    right = ranks[feature[at], every] > last[at]
                place = place * 2 + right
            for of_class, share in zip(votes, shares):
                of_class += share.take(place)
        total = votes.sum(axis=0)
        return (votes / np.where(total == 0, 1, total)).T


def with_votes(encoded: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability``, an array with the forest's probability of each class."""
    trees = forest_nodes(forest, encoded.sparkSession)
    depth = max(tree.depth for tree in forest.trees)
    if depth > _DEEPEST:
        return forest.transform(encoded).withColumn("probability", vector_to_array("probability"))
    votes = Votes.of(trees, forest.numFeatures, forest.numClasses, depth)

    @F.arrow_udf("array<double>")
    def probability(features: pa.Array) -> pa.Array:
        rows = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        found = votes.probabilities(rows)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
    return encoded.withColumn("probability", probability(vector_to_array(FEATURES_COL)))
