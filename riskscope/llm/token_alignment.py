"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Wherever a token of each ends at the same byte, the text
is cut; the tokens between two cuts form a group, and the two tokens that end there are linked.

The sequences of a whole batch of texts are merged in lockstep: one NumPy vector holds a pointer
into each text's A tokens and one into its B tokens. Each step compares the ends that all pointers
stand at, notes the cuts, and moves whichever pointer is behind. Texts that are done are taken out
of the vectors. A long text fills many places, each with its own stretch of bytes, since cuts in one
stretch do not depend on another; so one long text doesn't keep a batch waiting.

A link's weight is how often the corpus links its two ids. As both tokens end at one byte, the
shorter is an ending of the longer, so there can't be more kinds of link than there are endings of
tokens in the two vocabularies. Counts by kind are therefore small however large the corpus is, and
are sent to all tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STRETCH = 4096  # bytes of a text merged by one pair of pointers
_BATCH_BYTES = 700_000  # of text tokenized at once
_LINKS = 500_000  # counted or weighed at once
_MARK = "▁"
# How byte-level models of this family divide text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Tokens(NamedTuple):
    """Tokens of several texts, one after the other: ids, the byte each ends at in its text, and
    where each text's tokens start, with the total at the end."""

    ids: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(ids: Sequence[Sequence[int]], lengths: np.ndarray) -> Tokens:
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
        flat = np.fromiter((i for one in ids for i in one), np.int64, starts[-1])
        total = np.concatenate([[0], np.cumsum(lengths[flat])])
        before = total[starts[:-1]].repeat(np.diff(starts))
        return Tokens(flat, total[1:] - before, starts)


def merge(a: Tokens, b: Tokens, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the tokens that end together, in order of the text."""
    texts = len(a.starts) - 1
    some = (np.diff(a.starts) > 0) & (np.diff(b.starts) > 0)
    size = np.zeros(texts, np.int64)
    size[some] = a.ends[a.starts[1:][some] - 1]
    # Ends of all texts on one line, so that a stretch's first tokens can be looked up at once.
    before = np.concatenate([[0], np.cumsum(size + 1)])
    line_a = a.ends + before[:-1].repeat(np.diff(a.starts))
    line_b = b.ends + before[:-1].repeat(np.diff(b.starts))
    parts = -(-size // stretch)
    text = np.arange(texts).repeat(parts)
    part = np.arange(len(text)) - (np.cumsum(parts) - parts).repeat(parts)
    low = before[text] + part * stretch
    high = before[text] + np.minimum((part + 1) * stretch, size[text])
    at_a, stop_a = (np.searchsorted(line_a, edge, "right") for edge in (low, high))
    at_b, stop_b = (np.searchsorted(line_b, edge, "right") for edge in (low, high))
    cuts_a, cuts_b = [], []
    while True:
        going = (at_a < stop_a) & (at_b < stop_b)
        if not going.all():
            at_a, stop_a, at_b, stop_b = at_a[going], stop_a[going], at_b[going], stop_b[going]
        if not len(at_a):
            break
        end_a, end_b = line_a[at_a], line_b[at_b]
        together = end_a == end_b
        cuts_a.append(at_a[together])
        cuts_b.append(at_b[together])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
    if not cuts_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def group_texts(a: Tokens, b: Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, groups in order."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[cuts_a] = last_b[cuts_b] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # A token comes after those of its own side before it, and the other side's earlier groups.
    ends_a, ends_b = np.append(cuts_a + 1, len(a.ids)), np.concatenate([[0], cuts_b + 1])
    place_a = np.arange(len(a.ids)) + ends_b[group_a]
    place_b = np.arange(len(b.ids)) + ends_a[group_b]
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[place_a] = 3 * a.ids + last_a
    order[place_b] = 3 * b.ids + 2 * last_b
    words = _decimals(int(order.max(initial=0)) // 3 + 1)
    starts = a.starts + b.starts
    return ["".join([words[i] for i in order[i:j].tolist()])[:-1] for i, j in zip(starts, starts[1:])]


@cache
def _decimals(n: int) -> list[str]:
    size = 1 << (n - 1).bit_length()  # few sizes, so few lists
    return _decimals(size) if size != n else [f"{i}{mark}" for i in range(n) for mark in ",|;"]


class ByteTokenizer:
    """A byte-level BPE model in the JSON format. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # The format writes printable bytes as themselves and the others as the characters from 256.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in token)
        # Ids are in order of the merges, so they serve as ranks.
        self.model = tiktoken.Encoding("byte-level", pat_str=_SPLIT, special_tokens={},
                                       mergeable_ranks={t: i for i, t in enumerate(self.bytes) if t})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A SentencePiece BPE model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i)
                              else piece.replace(_MARK, " ").encode("utf-8"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Both tokenizers with the byte lengths of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.lengths = [np.array([len(t) for t in side.bytes]) for side in self.sides]

    def tokens(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """Tokens of both sides; none for texts that are empty or that either side changes."""
        full = [t or "" for t in texts]
        found = [side.encode(full) for side in self.sides]
        for k, text in enumerate(full):
            whole = b" " + text.encode("utf-8")
            if not text or any(b"".join([side.bytes[i] for i in ids[k]]) != whole
                               for side, ids in zip(self.sides, found)):
                found[0][k] = found[1][k] = []
        a, b = (Tokens.of(ids, lengths) for ids, lengths in zip(found, self.lengths))
        return a, b


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _small_batches(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(ids, texts) of some rows at a time, by the size of their texts."""
    texts = batch.column(1)
    first = size = 0
    for row in range(batch.num_rows):
        size += len(texts[row].as_py() or "")
        if size >= _BATCH_BYTES or row == batch.num_rows - 1:
            yield batch.column(0).slice(first, row + 1 - first), texts.slice(first, row + 1 - first).to_pylist()
            first, size = row + 1, 0


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups_sha256, link_a, link_b) for each row: token counts, a digest of the
    groups (see :func:`group_texts`; empty without tokens) and the linked ids in order."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            for ids, texts in _small_batches(batch):
                a, b = aligner.tokens(texts)
                cuts = merge(a, b)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else ""
                           for g in group_texts(a, b, *cuts)]
                offsets = np.searchsorted(cuts[0], a.starts).astype(np.int32)
                links = [pa.ListArray.from_arrays(offsets, pa.array(side.ids[cut].astype(np.int32)))
                         for side, cut in zip((a, b), cuts)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(a.starts)), pa.array(np.diff(b.starts)), pa.array(digests), *links],
                    ["doc_id", "n_a", "n_b", "groups_sha256", "link_a", "link_b"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, groups_sha256 string, link_a array<int>, link_b array<int>")


def _kinds(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
    """Each link's two ids as one number."""
    of_a, of_b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (a, b))
    return of_a << 32 | of_b


def _few_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_LINKS`` links, or of one row with more."""
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column("link_a").offsets.to_numpy()), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + _LINKS, "right")))
            yield batch.slice(first, last - first)
            first = last


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link_a, link_b, n, best): how often each two ids are linked, and whether no other id is
    linked to the B id more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _few_links(batches):
            new, n = np.unique(_kinds(batch, "link_a", "link_b"), return_counts=True)
            kinds, place = np.unique(np.concatenate([kinds, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(kinds)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kinds >> 32), pa.array(kinds & 0xFFFFFFFF), pa.array(counts)],
                                         ["link_a", "link_b", "n"])
    total = (aligned.select("link_a", "link_b").mapInArrow(count, "link_a long, link_b long, n long")
             .groupBy("link_a", "link_b").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy("link_b"))
    return total.withColumn("best", F.col("n") == most)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row.

    A are the byte-level tokens of a space and the text, B the pieces of the text. ``count_sum``
    adds up how often the whole table links the ids of each link, and ``n_best`` counts the links
    whose count is the highest of their B id. NULL and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens and zeros throughout. Repeated rows count each.
    """
    spark = docs.sparkSession
    aligned = stored(aligned_tokens(docs, byte_path, piece_path), "alignment")
    counts = stored(link_counts(aligned), "link-counts").toArrow()
    kinds = counts["link_a"].to_numpy() << 32 | counts["link_b"].to_numpy()
    order = np.argsort(kinds)
    table = spark.sparkContext.broadcast((
        kinds[order], counts["n"].to_numpy()[order], counts["best"].to_numpy()[order].astype(np.int64)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in _few_links(batches):
            place = np.searchsorted(known, _kinds(batch, "link_a", "link_b"))
            links = np.diff(batch.column("link_a").offsets.to_numpy()).astype(np.int64)
            edges = np.concatenate([[0], np.cumsum(links)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[place])])[edges]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), pa.array(links), pa.array(links),
                 *map(pa.array, sums), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return aligned.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of every text in the ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read(spark, source_dir, "documents"), os.path.join(folder, BYTE_MODEL),
                           os.path.join(folder, PIECE_MODEL))
