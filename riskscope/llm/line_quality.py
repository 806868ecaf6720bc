"""Score document quality with a conditional random field over lines.

Every line is described by simple measures of its own text and by those of the lines before
and after it. A linear-chain conditional random field, in which the label of a line also
depends on its neighbours' labels, gives each line's probability of being good. Their mean,
weighted by line length, is the document's raw quality; a logistic curve fitted to labelled
documents turns it into the probability that the document is good.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.labelled import class_sizes, in_fold, labelled_sample
from riskscope.llm.tables import read

PER_CLASS = 2_000  # labelled documents of each class that the model is fitted on
_UPPER, _DIGITS = re.compile(r"[A-Z]").findall, re.compile(r"[0-9]").findall
_SYMBOLS, _STOPS = re.compile(r"[#*$%&|<>!]").findall, re.compile(r"[.,;:?]").findall
_N = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths) of the lines that hold a word."""
    rows, lengths, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        rows.append((1.0, min(len(words), 50) / 50, len(_UPPER(line)) / n, len(_DIGITS(line)) / n,
                     len(_SYMBOLS(line)) / n, len(_STOPS(line)) / len(words),
                     1 - len(set(words)) / len(words), min(n / len(words), 20) / 20,
                     float(line in seen)))
        lengths.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, _N), np.array(lengths, np.float64)


def _with_neighbours(x: np.ndarray) -> np.ndarray:
    edge = np.zeros((1, x.shape[1]))
    return np.hstack([x, np.vstack([edge, x[:-1]]), np.vstack([x[1:], edge])])


class _Chains:
    """Lines of many documents, arranged so that one step handles a line of each document."""

    def __init__(self, documents: Sequence[np.ndarray]):
        sizes = np.array([len(d) for d in documents], np.int64)
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.active = [int(np.searchsorted(-sizes, -t, side="left"))
                       for t in range(int(sizes[0]) if len(sizes) else 0)]
        self.offsets = np.concatenate([[0], np.cumsum([len(d) for d in documents])]).astype(int)
        starts = self.offsets[:-1][self.order]
        self.steps = [starts[:n] + t for t, n in enumerate(self.active)]

    def marginals(self, good: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(line is good), and the expected label pairs summed over neighbouring lines.

        ``good`` is the score of label 1 over label 0 of each line, ``change`` the scores of
        label pairs.
        """
        local = np.stack([np.zeros_like(good), good], axis=1)
        forward, backward = np.zeros_like(local), np.zeros_like(local)
        for t, at in enumerate(self.steps):
            forward[at] = local[at]
            if t:
                before = forward[self.steps[t - 1][:len(at)]]
                forward[at] += np.logaddexp(before[:, :1] + change[0], before[:, 1:] + change[1])
                forward[at] -= forward[at].max(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(self.steps) - 1, 0, -1):
            at = self.steps[t]
            after = backward[at] + local[at]
            before = self.steps[t - 1][:len(at)]
            back = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
            joint = forward[before][:, :, None] + change + after[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[before] = back - back.max(axis=1, keepdims=True)
        odds = (forward + backward) @ np.array([-1.0, 1.0])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500))), pairs


@dataclass
class LineModel:
    """Weights of line features, of label pairs, and of the final curve (slope, offset)."""

    weights: np.ndarray
    change: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def raw(self, documents: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted share of good lines; a half for a document without lines."""
        chains = _Chains([x for x, _ in documents])
        if not chains.steps:
            return np.full(len(documents), 0.5)
        x = np.vstack([_with_neighbours(x) for x, _ in documents if len(x)])
        good, _ = chains.marginals(x @ self.weights, self.change)
        lengths = np.concatenate([n for _, n in documents])
        total = np.concatenate([[0], np.cumsum(lengths)])[chains.offsets]
        weighted = np.concatenate([[0], np.cumsum(good * lengths)])[chains.offsets]
        size = np.diff(total)
        return np.where(size > 0, np.diff(weighted) / np.maximum(size, 1), 0.5)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        slope, offset = self.curve
        raw = self.raw([line_features(t or "") for t in texts])
        return 1 / (1 + np.exp(-(slope * raw + offset)))


def fit(rows: Sequence[tuple[str | None, int]], steps: int = 150, penalty: float = 1e-4,
        sizes: tuple[int, int] | None = None) -> LineModel:
    """Fit on (text, 1 if good else 0): the lines of a document carry its label. Classes weigh
    the same for the lines, whatever their size. ``sizes`` are the numbers of bad and good
    documents that ``rows`` were sampled from, if not alike; the final curve holds for these."""
    documents = [line_features(text or "") for text, _ in rows]
    labels = np.array([label for _, label in rows], np.float64)
    model = LineModel(np.zeros(3 * _N), np.zeros((2, 2)))
    share = labels.mean() if len(labels) else 0.5
    if share in (0.0, 1.0) or not any(len(x) for x, _ in documents):
        model.curve = (0.0, 4.0 * (2 * share - 1))
        return model
    of_class = [[x for (x, _), y in zip(documents, labels) if y == value and len(x)]
                for value in (0, 1)]
    groups = [(value, _Chains(xs), np.vstack([_with_neighbours(x) for x in xs]))
              for value, xs in enumerate(of_class) if xs]
    theta = np.zeros(3 * _N + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):  # Adam on the conditional likelihood
        gradient = penalty * theta
        for value, chains, x in groups:
            good, pairs = chains.marginals(x @ theta[:-4], theta[-4:].reshape(2, 2))
            seen = np.zeros((2, 2))
            seen[value, value] = pairs.sum()
            gradient[:-4] += x.T @ (good - value) / len(x)
            gradient[-4:] += (pairs - seen).ravel() / len(x)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model.weights, model.change = theta[:-4], theta[-4:].reshape(2, 2)
    good = sizes[1] / sum(sizes) if sizes else share
    weights = np.where(labels == 1, good / share, (1 - good) / (1 - share))
    model.curve = _logistic(model.raw(documents), labels, weights)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through labels ``y`` at ``x``, by Newton's method."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = design.T @ (design * (weights * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        beta -= np.linalg.solve(curvature, design.T @ (weights * (p - y)) + 0.1 * beta)
    return float(max(beta[0], 0.0)), float(beta[1])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) for every row; NULL text counts as empty, ids and repeats pass through."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.scores([t.as_py() for t in part.column(1)]))],
                    ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")


def quality_scores(spark: SparkSession, source_dir: str, folds: int = 5, held_out: int = 0,
                   threshold: float = 0.3) -> DataFrame:
    """Every document's quality; labels of the held-out fold are not learned from."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    usable = ~in_fold(F.col("doc_id"), folds, held_out)
    sample = labelled_sample(docs, labels, "quality", usable, PER_CLASS)
    model = fit([(r.text, r.label) for r in sample.toLocalIterator()],
                sizes=class_sizes(labels, "quality", usable))
    return (score_quality(docs, model)
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
