"""How much each input raises or lowers a forest's probability (Shapley values, exact).

With only some inputs known, a tree follows the splits on these and goes both ways at the others,
weighted by how many training rows went each way. An input's Shapley value is the average change
of the probability when it becomes known, over all orders of the inputs.

A leaf counts with the product of one factor per input on its path: known, 1 if the row passes all
of the path's splits on that input, else 0; unknown, the share of training rows that pass. The
average over all orders of such a product is the integral over t from 0 to 1 of the other inputs'
factors, each known with probability t. The integrand is a polynomial, for which a few points of
Gauss-Legendre quadrature are exact. Rows and leaves are worked on as whole arrays.

What a leaf contributes depends only on which inputs of its path a row passes, and a path has few
inputs. So this is worked out once for each such set, and rows look it up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskscope.schema import FEATURES_COL
from riskscope.session import scratch_path

_CELLS = 4_000_000  # rows times leaves times inputs on a path, worked on at once
_TABLE = 16_000_000  # contributions kept for looking up; forests with more are worked out row by row
_LEAVES, _ROWS = 64, 128  # looked up at once


@dataclass
class Leaves:
    """All leaves of a forest. ``value`` is what a leaf adds to the probability. The other arrays have
    a column for each input on a leaf's path: a row passes if ``low`` < its value <= ``high``, as the
    share ``passed`` of the training rows did. Short paths are filled up with what everyone passes."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    passed: np.ndarray
    value: np.ndarray
    n_features: int

    @property
    def base(self) -> float:
        """The probability with no input known."""
        return float((self.value * self.passed.prod(axis=1)).sum())

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Shapley values: a line for each of ``rows``, a column for each input."""
        leaves, width = self.feature.shape
        if leaves * 2 ** width * self.n_features <= _TABLE:
            return self._looked_up(rows)
        at_once = max(1, _CELLS // self.feature.size)
        return np.concatenate([np.zeros((0, self.n_features))] + [
            self._contributions(rows[i:i + at_once]) for i in range(0, len(rows), at_once)])

    def _contributions(self, rows: np.ndarray) -> np.ndarray:
        own = rows[:, self.feature]
        change = self._changes((own > self.low) & (own <= self.high)).reshape(len(rows), -1)
        of = self.feature.ravel()
        return np.stack([change[:, of == f].sum(axis=1) for f in range(self.n_features)], axis=1)

    def _changes(self, passes: np.ndarray) -> np.ndarray:
        """What each input on each leaf's path contributes, for rows that pass there or not."""
        known = passes.astype(float)
        points, weights = np.polynomial.legendre.leggauss(self.feature.shape[1] // 2 + 1)
        others = np.zeros_like(known)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factor = t * known + (1 - t) * self.passed
            others += weight * factor.prod(axis=2, keepdims=True) / factor
        return others * (known - self.passed) * self.value[:, None]

    @cached_property
    def _by_set(self) -> np.ndarray:
        """Contributions by leaf and set of passed inputs; the path's input j is bit j of the set."""
        leaves, width = self.feature.shape
        found = np.zeros((leaves, 2 ** width, self.n_features))
        at, bits = np.arange(leaves), np.arange(width)
        for number in range(2 ** width):
            passes = np.broadcast_to(number >> bits & 1, (1, leaves, width))
            for j, change in enumerate(self._changes(passes)[0].T):
                found[at, number, self.feature[:, j]] += change
        return found.reshape(-1, self.n_features)

    @cached_property
    def _sets(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each input, its thresholds, and the bits that a value up to each of them, a higher one and
        a missing one set in each leaf."""
        found = []
        for f in range(self.n_features):
            own = self.feature == f
            edges = np.unique(np.concatenate([self.low[own], self.high[own]]))
            edges = edges[np.isfinite(edges)]
            values = np.concatenate([edges, [np.inf, np.nan]])[:, None, None]
            passes = own & (values > self.low) & (values <= self.high)
            found.append((edges, passes @ (1 << np.arange(self.feature.shape[1]))))
        return found

    def _looked_up(self, rows: np.ndarray) -> np.ndarray:
        places = [np.searchsorted(edges, rows[:, f]) + np.isnan(rows[:, f]) for f, (edges, _) in enumerate(self._sets)]
        found = np.zeros((len(rows), self.n_features))
        sets = 2 ** self.feature.shape[1]
        # A few leaves and rows at a time, whose contributions stay in the processor's cache.
        for leaf in range(0, len(self.value), _LEAVES):
            bits = [b[:, leaf:leaf + _LEAVES] for _, b in self._sets]
            first = np.arange(leaf, leaf + bits[0].shape[1]) * sets
            for i in range(0, len(rows), _ROWS):
                at = first + sum(b[place[i:i + _ROWS]] for b, place in zip(bits, places))
                found[i:i + _ROWS] += self._by_set.take(at, axis=0, mode="clip").sum(axis=1)
        return found


def forest_nodes(forest: RandomForestClassificationModel, spark) -> dict[int, dict[int, dict]]:
    """The nodes of each tree by id, as MLlib saves them. Their number is bounded by the forest's
    settings (200 trees of depth 5: 12,600), whatever it was trained on."""
    path = scratch_path(spark, "forest")
    forest.save(path)
    trees: dict[int, dict[int, dict]] = {}
    for row in spark.read.parquet(f"{path}/data").collect():
        node = row.nodeData.asDict(recursive=True)
        trees.setdefault(row.treeID, {})[node["id"]] = node
    return trees


def forest_leaves(trees: dict[int, dict[int, dict]], label: int, n_features: int) -> Leaves:
    """The leaves of ``trees`` with the probability of the class ``label``; inputs are numbers."""
    found = []
    for nodes in trees.values():
        open_nodes = [(0, {})]
        while open_nodes:
            at, path = open_nodes.pop()
            node = nodes[at]
            if node["leftChild"] < 0:
                stats = node["impurityStats"]
                found.append((path, stats[label] / sum(stats) / len(trees)))
                continue
            feature, (threshold,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
            low, high, passed = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((node["leftChild"], (low, min(high, threshold))),
                                  (node["rightChild"], (max(low, threshold), high))):
                share = sum(nodes[child]["impurityStats"]) / sum(node["impurityStats"])
                open_nodes.append((child, path | {feature: (*bounds, passed * share)}))
    width = max([1, *(len(path) for path, _ in found)])
    lines = [[(f, *path[f]) for f in path] + [(0, -np.inf, np.inf, 1.0)] * (width - len(path)) for path, _ in found]
    feature, low, high, passed = np.moveaxis(np.array(lines, float).reshape(len(found), width, 4), 2, 0)
    return Leaves(feature.astype(int), low, high, passed, np.array([v for _, v in found]), n_features)


def with_contributions(rows: DataFrame, leaves: Leaves, names: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of encoded rows, and a column of Shapley values for each input."""
    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array(batch.pop("_features").tolist(), float).reshape(len(batch), leaves.n_features)
            batch[names] = leaves.contributions(values)
            yield batch
    kept = rows.select(*keep, vector_to_array(FEATURES_COL).alias("_features"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]
    return kept.mapInPandas(explained, ", ".join(types + [f"`{n}` double" for n in names]))
