"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Fingerprints that differ in few bits are linked, and linked documents form groups.

To find the links, a fingerprint is embedded as 32 counts: the set bits of each of its two-bit
segments. The Manhattan distance of two embeddings is never more than the number of differing
bits. The segments form ``d + 2`` blocks for a bit distance of ``d``; two embeddings within
Manhattan distance d agree wholly in at least two of these blocks. So every distinct
fingerprint enters one grid cell for each pair of blocks, and a link is always found in some
cell. Inside a cell, fingerprints are compared only if their total counts are within d
(again a lower bound), and then verified bit by bit.

Fingerprints are made unique before the join, so exact copies cost one row. A cell with more
than ``max_cell`` fingerprints is split into chunks, and every two chunks of it meet in a task
of their own. A task reports only links that connect what it has not connected already: at
most one per row, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.operators.graph import linked_components
from riskscope.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_SLICE = 65_536


def fingerprint(text: str | None, n_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text. Letters A-Z are lower-cased, words end at ASCII white space;
    fewer than ``n_words`` words make one shingle, no words the fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(n_words, len(words))
    starts, ends = starts[:len(words) - reach + 1].tolist(), ends[reach - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _SLICE):
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in
                           zip(starts[at:at + _SLICE], ends[at:at + _SLICE])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprints(docs: DataFrame, n_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed 64-bit number."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), n_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, bits long")


def _counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, kept in that segment."""
    high, low = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    return (F.shiftleft(high.bitwiseAND(bits).bitwiseAND(low), 1)
            .bitwiseOR(high.bitwiseXOR(bits).bitwiseAND(low)))


def _blocks(n: int) -> list[int]:
    """Masks that cut the 32 segments into n blocks, as signed numbers."""
    edges = [2 * (32 * i // n) for i in range(n)] + [64]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_cell(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that span the groups of one cell, as pairs of positions.

    Walks from fingerprint to linked fingerprint; one that has been reached is never compared
    again, so a dense group costs little more than one pass.
    """
    total = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(total, kind="stable")
    bits, total = bits[order], total[order]
    left = np.arange(len(bits))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            lo, hi = np.searchsorted(total[left], (total[at] - max_bits, total[at] + max_bits + 1))
            near = lo + np.flatnonzero(np.bitwise_count(bits[left[lo:hi]] ^ bits[at]) <= max_bits)
            if len(near):
                found = left[near]
                left = np.delete(left, near)
                queue.extend(found)
                yield from ((order[at], order[x]) for x in found)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (cell, part); rows come sorted by these."""
    def emit(t: pa.Table) -> pa.RecordBatch:
        cell, part = t["cell"].to_numpy(), t["part"].to_numpy()
        bits, doc = t["bits"].to_numpy().view(np.uint64), t["doc_id"].to_numpy()
        first = np.flatnonzero(np.concatenate(
            ([True], (cell[1:] != cell[:-1]) | (part[1:] != part[:-1]))))
        sizes = np.diff(np.append(first, len(cell)))
        src, dst = [], []
        for n in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):  # small cells all at once
            at = first[sizes == n]
            for i, j in combinations(range(n), 2):
                hit = at[np.bitwise_count(bits[at + i] ^ bits[at + j]) <= max_bits]
                src.append(doc[hit + i])
                dst.append(doc[hit + j])
        for a, n in zip(first[sizes > 8], sizes[sizes > 8]):
            pairs = np.array(list(_links_in_cell(bits[a:a + n], max_bits)),
                             np.int64).reshape(-1, 2) + a
            src.append(doc[pairs[:, 0]])
            dst.append(doc[pairs[:, 1]])
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *src])),
                                           pa.array(np.concatenate([none, *dst]))], ["src", "dst"])

    held: pa.Table | None = None
    for batch in batches:
        t = pa.Table.from_batches([batch])
        held = t if held is None else pa.concat_tables([held, t])
        cell, part = held["cell"].to_numpy(), held["part"].to_numpy()
        if not len(cell):
            continue
        # The last run may go on in the next batch.
        same = (cell == cell[-1]) & (part == part[-1])
        cut = len(cell) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield emit(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield emit(held)


def near_duplicates(docs: DataFrame, n_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    max_cell: int = 20_000) -> DataFrame:
    """(doc_id, bits, component_id): the group of every row, named by its smallest doc_id.

    NULL and empty texts have the fingerprint zero and are linked like any other. A row with
    a NULL doc_id keeps it, takes the group of its fingerprint, and names no group unless all
    of the group's ids are NULL. Repeated rows stay.
    """
    prints = stored(fingerprints(docs, n_words), "fingerprints")
    unique = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).dropna()
    blocks = _blocks(max_bits + 2)
    keys = [F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(a)),
                       F.col("counts").bitwiseAND(F.lit(b)))
            for k, (a, b) in enumerate(combinations(blocks, 2))]
    cells = (unique.withColumn("counts", _counts(F.col("bits")))
             .select("bits", "doc_id", F.explode(F.array(*keys)).alias("cell")))
    large = (cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > max_cell)
             .select("cell", F.ceil(F.col("n") / max_cell).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    parts = F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.least(chunk, other) * F.col("chunks") + F.greatest(chunk, other)))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (cells.join(large, "cell", "left")
             .select("cell", "bits", "doc_id", F.explode(parts).alias("part"))
             .repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part"))
    links = dealt.mapInArrow(lambda batches: _links(batches, max_bits), "src long, dst long")
    groups = linked_components(links)
    named = (unique.join(groups, unique["doc_id"] == groups["node"])
             .select("bits", F.col("label").alias("component_id"))
             .unionByName(unique.join(groups, unique["doc_id"] == groups["node"], "left_anti")
                          .select("bits", F.col("doc_id").alias("component_id"))))
    return prints.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows that repeat both id and text stay once; different texts under one id all stay. Rows
    with a NULL id can't be told apart and stay.
    """
    groups = stored(near_duplicates(docs), "groups")
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    left = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = (groups.where(F.col("doc_id") == F.col("component_id"))
                .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    return (left.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(left.join(repeated, "doc_id", "left_semi").select(docs.columns)
                         .dropDuplicates(["doc_id", "text"])))


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")
