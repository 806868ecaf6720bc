"""Grow a random forest level by level over binned rows.

The inputs are cut into at most ``maxBins`` bins, so that a row takes a byte per input, and kept in
blocks of many rows. For each level, every task counts the labels in each bin of the open nodes of all
trees, a block at a time; the counts are added up by tree, and each tree's best splits are chosen
where they were added. How often a tree draws a row follows from the tree and the row's block, so draws
are made anew for each level instead of being kept for every row and tree.

Splits, bins and draws are those of MLlib's ``RandomForestClassifier``, and so is the model returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.session import scratch_path, stored

_BLOCK_ROWS = 65_536
_CLASSES = 2
_COUNTS = 16_000_000  # kept at once by a task; more take further passes
_FEW_NODES = 16  # of a level; these are worked on one by one, more by lookup
_PAIRED_ROWS = 3_000  # for each node; from then on inputs are counted two at a time
_SPLIT = "tree int, node int, feature int, bin int, gain double, no long, yes long, left_no long, left_yes long"
_NODE = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
         "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
         "leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 thresholds between values, with about as many values between any two."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < bins:
        return middles
    below = np.cumsum(counts)[:-1]
    wanted = np.arange(1, bins) * counts.sum() / bins
    after = np.clip(np.searchsorted(below, wanted), 1, len(below) - 1)
    nearest = np.where(wanted - below[after - 1] < below[after] - wanted, after - 1, after)
    return middles[np.unique(nearest)]


def _blocks(rows: DataFrame, points: list[np.ndarray], block_rows: int) -> DataFrame:
    """(block, cells): for each input of about ``block_rows`` rows, their bins and labels as bytes."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "cells": pa.array(
                [np.concatenate(held, axis=1).tobytes()], pa.binary())})
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(points))
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
            held.append(np.stack([np.searchsorted(p, values[:, f]).astype(np.uint8) * _CLASSES + label
                                  for f, p in enumerate(points)]))
            size += len(label)
            if size >= block_rows:
                yield full()
                block, held, size = block + 1, [], 0
        if size:
            yield full()
    return rows.mapInArrow(packed, "block long, cells binary")


def _draw_table(rate: float) -> np.ndarray:
    """How often a row is drawn, for each 16-bit random number (Poisson)."""
    chances = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


@dataclass
class Growth:
    """Trees as arrays, with a line for each tree and its nodes numbered level by level: the children of
    node i are 2 i + 1 and 2 i + 2. Leaves and missing nodes have the feature -1."""

    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    labels: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int) -> Growth:
        size = (trees, 2 ** (depth + 1) - 1)
        return cls(np.full(size, -1), np.zeros(size, int), np.full(size, -1.0), np.zeros((*size, _CLASSES), int))

    def places(self, tree: int, cells: np.ndarray, level: int) -> np.ndarray:
        """Each row's node, counted from the first one of the level."""
        place = np.zeros(cells.shape[1], np.uint8 if level <= 8 else np.int64)
        feature, last = self.feature[tree], self.bin[tree] * _CLASSES + _CLASSES - 1
        for step in range(level):
            first, n = 2 ** step - 1, 2 ** step
            if n <= _FEW_NODES:
                right = np.zeros(len(place), bool)
                for k in range(n):
                    if feature[first + k] >= 0:
                        right |= (place == k) & (cells[feature[first + k]] > int(last[first + k]))
            else:
                at = first + place.astype(np.int64)
                right = (cells[feature[at], np.arange(len(place))] > last[at]) & (feature[at] >= 0)
            place = place * 2 + right
        return place

    def top(self, depth: int) -> Growth:
        """The trees as they are when they end at ``depth``."""
        size = 2 ** (depth + 1) - 1
        made = Growth(*(x[:, :size].copy() for x in (self.feature, self.bin, self.gain, self.labels)))
        made.feature[:, size // 2:] = -1
        return made

    def merge_equal_leaves(self) -> None:
        """Make a leaf of a node whose children are leaves with the same likelier label."""
        likelier = self.labels.argmax(axis=2)
        for i in reversed(range(self.feature.shape[1] // 2)):
            left, right = 2 * i + 1, 2 * i + 2
            same = (self.feature[:, left] < 0) & (self.feature[:, right] < 0) & (likelier[:, left] == likelier[:, right])
            self.feature[same, i] = -1

    def nodes(self, tree: int, points: list[np.ndarray], impurity: str) -> list[tuple]:
        """The tree's nodes as MLlib saves them, parents before children."""
        made: list = []

        def add(i: int) -> int:
            at, labels, f = len(made), self.labels[tree, i], int(self.feature[tree, i])
            made.append(None)
            left, right = (add(2 * i + 1), add(2 * i + 2)) if f >= 0 else (-1, -1)
            split = (f, [float(points[f][self.bin[tree, i]])], -1) if f >= 0 else (-1, [], -1)
            made[at] = (tree, (at, float(labels.argmax()), float(_impurity(labels, impurity)), labels.astype(float).tolist(),
                               int(labels.sum()), float(self.gain[tree, i]) if f >= 0 else -1.0, left, right, split))
            return at
        add(0)
        return made


def _impurity(labels: np.ndarray, kind: str) -> np.ndarray:
    share = labels / np.maximum(labels.sum(axis=-1, keepdims=True), 1)
    if kind == "gini":
        return 1 - (share ** 2).sum(axis=-1)
    return -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=-1)


def _count_labels(blocks: DataFrame, n_inputs: int, growth: Growth, level: int, nodes: dict[int, np.ndarray],
                  tried: np.ndarray, width: int, draws: np.ndarray | None, seed: int) -> DataFrame:
    """(tree, counts), one row for each task and tree: how often its open ``nodes`` drew each label, by
    input tried and bin."""
    size = width * _CLASSES
    of_label = np.tile(np.eye(_CLASSES), (width, 1))

    def rows_by_node(place: np.ndarray, drawn: np.ndarray, tree: int) -> Iterator[np.ndarray | slice]:
        """The drawn rows of each open node."""
        if level == 0:
            yield slice(None)
        elif level <= 2:
            for node in nodes[tree].tolist():
                yield np.flatnonzero((place == node) & drawn)
        else:
            place = place + ~drawn * place.dtype.type(2 ** level)
            by_node = place.argsort(kind="stable")
            ends = np.bincount(place, minlength=2 ** level).cumsum()
            for node in nodes[tree].tolist():
                yield by_node[ends[node - 1] if node else 0:ends[node]]

    def count(found: np.ndarray, tree: int, cells: np.ndarray, times: np.ndarray, inputs: np.ndarray,
              pairs: dict[tuple[int, int], np.ndarray]) -> None:
        place = growth.places(tree, cells, level)
        if len(inputs) <= _FEW_NODES:
            for k, rows in enumerate(rows_by_node(place, times > 0, tree)):
                weights, of_node = times[rows].astype(float), inputs[k].tolist()
                paired = len(of_node) // 2 * 2 if len(weights) >= _PAIRED_ROWS else 0
                for j in range(0, paired, 2):
                    f, g = of_node[j:j + 2]
                    if (f, g) not in pairs:
                        pairs[f, g] = (cells[f] // _CLASSES).astype(np.uint16) * np.uint16(size) + cells[g]
                    both = np.bincount(pairs[f, g][rows], weights, width * size).reshape(width, size)
                    found[k, j] += (both @ of_label).ravel()
                    found[k, j + 1] += both.sum(axis=0)
                for j in range(paired, len(of_node)):
                    found[k, j] += np.bincount(cells[of_node[j]][rows], weights, size)
            return
        number = np.full(2 ** level, -1)
        number[nodes[tree]] = np.arange(len(inputs))
        rows = np.flatnonzero((number[place] >= 0) & (times > 0))
        at, weights = number[place[rows]], times[rows].astype(float)
        for j in range(inputs.shape[1]):
            bins = at * size + cells[inputs[at, j], rows]
            found[:, j] += np.bincount(bins, weights, len(inputs) * size).reshape(-1, size)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = {t: tried[t, n] for t, n in nodes.items()}
        counts = {t: np.zeros((*i.shape, size)) for t, i in inputs.items()}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = np.frombuffer(packed.as_buffer(), np.uint8).reshape(n_inputs, -1)
                times, pairs = np.ones(cells.shape[1], np.uint8), {}
                for t, found in counts.items():
                    if draws is not None:
                        random = np.random.SFC64([seed % 2 ** 64, block, t]).random_raw(cells.shape[1] // 4 + 1)
                        times = draws.take(random.view(np.uint16)[:cells.shape[1]], mode="clip")
                    count(found, t, cells, times, inputs[t], pairs)
        yield pa.RecordBatch.from_pydict({
            "tree": pa.array(list(counts), pa.int32()),
            "counts": pa.array([c.astype(np.int64).tobytes() for c in counts.values()], pa.binary())})
    return blocks.mapInArrow(counted, "tree int, counts binary")


def _best_splits(counts: DataFrame, nodes: dict[int, np.ndarray], tried: np.ndarray, width: int, impurity: str,
                 least_rows: int, least_gain: float) -> DataFrame:
    """Each open node's labels and best split; without one that helps, its feature is -1."""
    def best(of_tree: pd.DataFrame) -> pd.DataFrame:
        tree = int(of_tree["tree"].iloc[0])
        total = sum(np.frombuffer(c, np.int64) for c in of_tree["counts"])
        by_bin = total.reshape(len(nodes[tree]), -1, width, _CLASSES)
        labels = by_bin[:, 0].sum(axis=1)
        left = by_bin.cumsum(axis=2)[:, :, :-1]
        right = labels[:, None, None] - left
        n_left, n_right = left.sum(axis=3), right.sum(axis=3)
        n = np.maximum(labels.sum(axis=1), 1)[:, None, None]
        gain = (_impurity(labels, impurity)[:, None, None] - n_left / n * _impurity(left, impurity)
                - n_right / n * _impurity(right, impurity))
        gain[(np.minimum(n_left, n_right) < max(least_rows, 1)) | (gain < least_gain)] = 0
        flat = gain.reshape(len(gain), -1)
        k, at = np.arange(len(gain)), flat.argmax(axis=1)
        j, split = np.divmod(at, width - 1)
        helps = flat[k, at] > 1e-12
        return pd.DataFrame({
            "tree": tree, "node": nodes[tree], "feature": np.where(helps, tried[tree, nodes[tree], j], -1), "bin": split,
            "gain": flat[k, at], "no": labels[:, 0], "yes": labels[:, 1],
            "left_no": left[k, j, split, 0], "left_yes": left[k, j, split, 1]})
    return counts.groupBy("tree").applyInPandas(best, _SPLIT)


def _inputs_tried(strategy: str, trees: int, n_inputs: int) -> int:
    """How many inputs a node may choose from."""
    if strategy == "auto":
        strategy = "sqrt" if trees > 1 else "all"
    return {"all": n_inputs, "sqrt": math.ceil(math.sqrt(n_inputs)), "log2": max(1, math.ceil(math.log2(n_inputs))),
            "onethird": math.ceil(n_inputs / 3)}[strategy]


def grow_forest(encoded: DataFrame, settings: RandomForestClassifier) -> RandomForestClassificationModel:
    """The forest that ``settings`` describe, fitted on rows with features and a label of 0 or 1."""
    return grow_forests(encoded, settings, [settings.getMaxDepth()])[0]


def grow_forests(encoded: DataFrame, settings: RandomForestClassifier,
                 depths: Sequence[int]) -> list[RandomForestClassificationModel]:
    """:func:`grow_forest` for each of ``depths``. A forest is the top of the deeper ones, so only the
    deepest one is grown."""
    spark, get = encoded.sparkSession, settings.getOrDefault
    trees, depth, width, seed = get("numTrees"), max(depths), get("maxBins"), get("seed")
    rows = stored(encoded.select(vector_to_array(get("featuresCol")).alias("features"),
                                 F.col(get("labelCol")).cast("double").alias("label")), "forest-rows")
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("a forest needs rows to learn from")
    # As many rows as MLlib looks at to find the bins.
    looked_at = rows if n_rows <= max(width ** 2, 10_000) else rows.sample(max(width ** 2, 10_000) / n_rows, seed)
    values = np.array([r.features for r in looked_at.select("features").collect()])
    points = [split_points(values[:, f], width) for f in range(values.shape[1])]
    tasks = 2 * spark.sparkContext.defaultParallelism
    blocks = stored(_blocks(rows, points, min(_BLOCK_ROWS, n_rows // tasks + 1)), "forest-blocks")
    blocks = blocks.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    draws = _draw_table(get("subsamplingRate")) if get("bootstrap") else None
    random = np.random.default_rng(seed % 2 ** 64)
    growth, is_open = Growth.empty(trees, depth), np.ones((trees, 1), bool)
    for level in range(depth):
        first, n = 2 ** level - 1, 2 ** level
        tried = np.sort(random.random((trees, n, len(points))).argsort(axis=2)[:, :, :_inputs_tried(
            get("featureSubsetStrategy"), trees, len(points))], axis=2)
        at_once = max(1, _COUNTS // (n * tried.shape[2] * width * _CLASSES))
        going_on = np.zeros((trees, 2 * n), bool)
        for start in range(0, trees, at_once):
            nodes = {t: np.flatnonzero(is_open[t]) for t in range(start, min(start + at_once, trees)) if is_open[t].any()}
            if not nodes:
                continue
            counts = _count_labels(blocks, len(points), growth, level, nodes, tried, width, draws, seed)
            found = _best_splits(counts, nodes, tried, width, get("impurity"), get("minInstancesPerNode"),
                                 get("minInfoGain")).toPandas()
            tree, node = found["tree"].to_numpy(), found["node"].to_numpy()
            labels, left = found[["no", "yes"]].to_numpy(), found[["left_no", "left_yes"]].to_numpy()
            growth.labels[tree, first + node] = labels
            growth.feature[tree, first + node] = found["feature"]
            growth.bin[tree, first + node] = found["bin"]
            growth.gain[tree, first + node] = found["gain"]
            split = found["feature"].to_numpy() >= 0
            for side, part in enumerate((left, labels - left)):
                child = 2 * node[split] + side
                growth.labels[tree[split], 2 * n - 1 + child] = part[split]
                going_on[tree[split], child] = part[split].min(axis=1) > 0
        is_open = going_on
    blocks.unpersist()
    made = []
    for d in depths:
        top = growth.top(d)
        top.merge_equal_leaves()
        made.append(_as_model(top, points, settings.copy({settings.maxDepth: d}), spark))
    return made


def _as_model(growth: Growth, points: list[np.ndarray], settings: RandomForestClassifier,
              spark: SparkSession) -> RandomForestClassificationModel:
    """A forest fitted on two rows, saved, given the nodes of ``growth`` instead of its own, and loaded."""
    path = scratch_path(spark, "grown-forest")
    two = [(Vectors.dense([float(label)] * len(points)), float(label)) for label in range(_CLASSES)]
    two_rows = spark.createDataFrame(two, [settings.getFeaturesCol(), settings.getLabelCol()]).coalesce(1)
    settings.fit(two_rows).save(path)
    nodes = [node for t in range(len(growth.feature)) for node in growth.nodes(t, points, settings.getImpurity())]
    spark.createDataFrame(nodes, _NODE).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)
