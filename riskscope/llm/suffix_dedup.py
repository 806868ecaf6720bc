"""Remove long passages that occur more than once anywhere in a corpus, to the byte.

Every string of ``length`` bytes that also starts elsewhere goes, in all its occurrences. Such
strings are neighbours in sorted order of all suffixes, so suffixes are sorted, one bucket at a
time, and compared to the depth of ``length`` bytes.

*Buckets.* A suffix belongs to the bucket of its anchor: of the 32-byte strings within its
first ``length`` bytes, the one with the smallest hash. Equal strings have equal anchors at
equal distances, so no repeat is split over two buckets. Suffixes that follow each other
mostly share an anchor, and an anchor that occurs once in the corpus rules out all its
suffixes; only the others are sorted. Anchors are found without moving any text.

*Order in a bucket.* Comparing repeats byte by byte would read them in full again and again.
Instead, a cover sample is ranked first: the positions at multiples of 16 bytes from the anchor,
by the ``length - 16`` bytes that follow them. As suffixes of a bucket are aligned at their
anchor, the next sample position is equally far from both sides of any comparison (one residue
covers all differences), so sixteen bytes and one rank decide it.

*Memory.* A task holds one batch of buckets and sorts a bounded number of suffixes at a time, those
equally far from their anchors together. Anchors with more than ``max_bucket`` places are
not gathered: each of their suffixes is named by a 128-bit hash, and names are counted.
Copies of whole texts are recognised by their digest, and one of them stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

LENGTH = 400
MAX_BUCKET = 10_000
_GRAM = 32
_STEP = 16
_BUFFER = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BATCH_BYTES = 4_000_000
_SUFFIXES = 400_000  # sorted at once, at about 100 bytes of memory each
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on (of fewer at the end)."""
    h, n = _BYTES[data], 1
    while n < _GRAM:
        h[:-n] = h[:-n] * _ODD + h[n:]
        h ^= h >> np.uint64(29)
        h *= _MIX
        n *= 2
    return h


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple:
    """(hash, place, first, last) for each anchor: the suffixes first to last belong to it."""
    n = ends - length + 1 - starts
    starts, n = starts[n > 0], n[n > 0]
    if not len(n):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    hashes = _gram_hashes(data)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    lowest = hashes & ~_PLACE | np.arange(len(data), dtype=np.uint64)
    reach, width = 1, length - _GRAM + 1
    while reach * 2 <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    suffix = np.repeat(starts - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
    place = (lowest[suffix] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.append(first[1:], len(place)) - 1
    return hashes[place[first]], place[first], suffix[first], suffix[last]


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, text_key, at, first, last) of every text (text_key, bytes)."""
    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for i, text in enumerate(batch.column(1)):
            text = text.as_py()
            for at in range(0, max(1, len(text) - length + 1), _BUFFER):
                yield i, at, text[at:at + _BUFFER + length - 1]

    def found(keys: pa.Array, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(p) for _, _, p in held], np.int64)
        ends = np.cumsum(sizes)
        hashes, place, first, last = _anchors(
            np.frombuffer(b"".join([p for _, _, p in held]), np.uint8), ends - sizes, ends, length)
        piece = np.searchsorted(ends, first, side="right")
        shift = np.array([at for _, at, _ in held], np.int64)[piece] - (ends - sizes)[piece]
        rows = pa.array(np.array([i for i, _, _ in held], np.int64)[piece])
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), keys.take(rows),
             *(pa.array((x + shift).astype(np.int32)) for x in (place, first, last))],
            ["anchor", "text_key", "at", "first", "last"])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for piece in pieces(batch):
                if len(piece[2]) < length:
                    continue
                held.append(piece)
                size += len(piece[2])
                if size >= _BUFFER:
                    yield found(batch.column(0), held)
                    held, size = [], 0
            if held:
                yield found(batch.column(0), held)
    return texts.select("text_key", "bytes").mapInArrow(
        anchors, "anchor long, text_key binary, at int, first int, last int")


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the suffixes of each repeated anchor cover.

    A context that repeats within a text is sent once; for each of its places a row without
    context says that it is a repeat already.
    """
    names = ["anchor", "large", "text_key", "first", "at", "context"]
    types = [pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        rows, size = [], 0
        for key, text, places in zip(*(batch.column(k) for k in range(3))):
            key, text, seen = key.as_py(), text.as_py(), {}
            for p in places.as_py():
                context = text[p["first"]:p["last"] + length]
                row = (p["anchor"], p["large"], key, p["first"], p["at"])
                same = (p["at"] - p["first"], context)
                if same in seen:
                    known = (*row[:4], p["first"] + len(context), None)
                    rows += [known] if seen[same] is None else [known, seen[same]]
                    seen[same] = None
                    continue
                seen[same] = (*row[:4], p["first"] + len(context), None)
                rows.append((*row, context))
                size += len(context)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)


def _repeated(bucket: np.ndarray, back: np.ndarray, suffix: np.ndarray, data: np.ndarray,
              length: int) -> np.ndarray:
    """Which suffixes of ``data`` start with a string that another of the same bucket and distance
    ``back`` to its anchor starts with."""
    head = back % _STEP
    sample, at_sample = np.unique(suffix + head, return_inverse=True)
    rows = np.lib.stride_tricks.sliding_window_view(data, length - _STEP)[sample]
    ranks = np.unique(rows.view(f"V{length - _STEP}").ravel(), return_inverse=True)[1]
    rest = np.zeros((2, len(suffix)), np.uint64)  # the bytes before the sample and after its rank
    for k in range(_STEP):
        byte = data[suffix + k + (length - _STEP) * (k >= head)]
        rest[k // 8] = rest[k // 8] << np.uint64(8) | byte
    aligned = (bucket * (length + 1) + back) * len(sample) + ranks[at_sample]
    order = np.lexsort((rest[1], rest[0], aligned))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in (aligned, rest[0], rest[1]):
        same &= key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def _repeats(bucket: np.ndarray, anchor: np.ndarray, contexts: list[bytes], length: int,
             at_once: int = _SUFFIXES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, start, end) of the byte runs, relative to their context, that repeats cover.

    ``anchor`` is where a context's anchor lies in it. Only suffixes equally far from their anchors
    can be equal, so they are sorted by ranges of that distance, about ``at_once`` at a time. A range
    begins at a multiple of the sample's step and thus has all samples it needs.
    """
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts], np.int64)
    offset = np.cumsum(sizes) - sizes
    n = sizes - length + 1
    of = np.repeat(np.arange(len(contexts), dtype=np.int32), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32)
    step = ((anchor[of] - start) // _STEP).astype(np.int32)
    part = np.cumsum(np.bincount(step)) // at_once  # of each step; steps of one part are sorted together
    repeated = np.zeros(len(of), bool)
    for k in np.unique(part):
        first, last = np.searchsorted(part, k), np.searchsorted(part, k, "right")
        own = np.flatnonzero((step >= first) & (step < last))
        if len(own):
            context, at = of[own], start[own].astype(np.int64)
            repeated[own] = _repeated(bucket[context], anchor[context] - at, offset[context] + at, data, length)
    linked = repeated[1:] & repeated[:-1] & (of[1:] == of[:-1])
    opens = np.flatnonzero(repeated & ~np.concatenate(([False], linked)))
    closes = np.flatnonzero(repeated & ~np.append(linked, False))
    return of[opens], start[opens], start[closes] + length


def _sorted_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from contexts sorted by anchor, text and place."""
    names, types = ["text_key", "start", "end"], [pa.binary(), pa.int32(), pa.int32()]
    held: list[tuple] = []
    size, last = 0, None

    def spans() -> pa.RecordBatch:
        anchors = np.array([r[0] for r in held], np.int64)
        bucket = np.cumsum(np.concatenate(([0], anchors[1:] != anchors[:-1])))
        first = np.array([r[2] for r in held], np.int64)
        of, start, end = _repeats(bucket, np.array([r[3] for r in held], np.int64) - first,
                                  [r[4] for r in held], length)
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i][1] for i in of], pa.binary()), pa.array((first[of] + start).astype(np.int32)),
             pa.array((first[of] + end).astype(np.int32))], names)

    for batch in batches:
        known = []
        for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
            if row[4] is None:
                known.append(row[1:4])
                continue
            if last is not None and row[:3] == last[:3]:
                continue  # the same place of a repeated row
            if size > _BATCH_BYTES and row[0] != last[0]:
                yield spans()
                held, size = [], 0
            held.append(row)
            size += len(row[4])
            last = row
        if known:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*known), types)), names)
    if held:
        yield spans()


def _named_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, first, _, context in zip(*(batch.column(k).to_pylist() for k in range(1, 5))):
            if context is None:
                continue
            n = len(context) - length + 1
            names = np.frombuffer(b"".join(
                [xxhash.xxh3_128_digest(context[i:i + length]) for i in range(n)]), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[::2]), pa.array(names[1::2]), pa.array([key] * n, pa.binary()),
                 pa.array(np.arange(first, first + n, dtype=np.int32))],
                ["name", "name2", "text_key", "start"])


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and in how many runs."""
    kept, at, runs, end = [], 0, 0, -1
    for start, stop in sorted(spans):
        if start > end:
            kept.append(text[at:start])
            runs += 1
        end = at = max(end, stop)
    left = b"".join([*kept, text[at:]])
    return left, len(text) - len(left), runs


@dataclass
class Repeats:
    """``copied`` (text_key): texts of several rows, long enough to go as a whole; ``cut``
    (text_key, kept, n_removed, n_spans): other texts that lose a part."""

    copied: DataFrame
    cut: DataFrame


def text_key(text: Column) -> Column:
    """Half of the text's SHA-256, which tells texts apart."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def find_repeats(docs: DataFrame, length: int = LENGTH, max_bucket: int = MAX_BUCKET) -> Repeats:
    """What the texts of ``docs`` (doc_id, text, ...) lose. ``length`` is 48 or more.

    NULL texts count as empty and texts shorter than ``length`` lose nothing. Repeated rows are
    copies of each other, so they lose everything, whatever their ids.
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    long = texts.where(F.length("bytes") >= length)
    of_text = stored(long.groupBy("text_key").agg(F.min("doc_id").alias("one"),
                                                  F.count(F.lit(1)).alias("n")), "texts")
    anchors = stored(find_anchors(long, length), "anchors")
    place = F.xxhash64("text_key", "at")
    repeated = stored(
        anchors.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"),
                                      F.count(F.lit(1)).alias("n"))
        .where("a < b").select("anchor", (F.col("n") > max_bucket).alias("large")), "repeated")
    places = (anchors.join(repeated, "anchor").groupBy("text_key")
              .agg(F.collect_set(F.struct("anchor", "large", "at", "first", "last")).alias("places"))
              .join(of_text, "text_key").withColumnRenamed("text_key", "key"))
    touched = stored(
        long.join(places, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("one")))
        .select("text_key", "bytes", "places", "n"), "touched")
    contexts = touched.select("text_key", "bytes", "places").mapInArrow(
        lambda b: _contexts(b, length), "anchor long, large boolean, text_key binary, first int, "
                                        "at int, context binary")
    order = ["anchor", "text_key", "first"]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows without a context need no bucket, so those of a frequent anchor go to many tasks.
    spread = F.when(F.col("context").isNull(), F.xxhash64("text_key", "first")).otherwise(0)
    spans = (contexts.where("not large or context is null").select(*order, "at", "context")
             .repartition(tasks, "anchor", spread).sortWithinPartitions(*order)
             .mapInArrow(lambda b: _sorted_buckets(b, length), "text_key binary, start int, end int"))
    if repeated.where("large").limit(1).count():
        named = (contexts.where("large").select(*order, "at", "context")
                 .mapInArrow(lambda b: _named_suffixes(b, length),
                             "name long, name2 long, text_key binary, start int"))
        start = F.xxhash64("text_key", "start")
        again = (named.groupBy("name", "name2").agg(F.min(start).alias("a"), F.max(start).alias("b"))
                 .where("a < b"))
        spans = spans.unionByName(named.join(again, ["name", "name2"], "left_semi").select(
            "text_key", "start", (F.col("start") + length).alias("end")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text.as_py(), [(s["start"], s["end"]) for s in spans_of.as_py()])
                    for text, spans_of in zip(batch.column(1), batch.column(2))]
            kept, removed, runs = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64())], ["text_key", "kept", "n_removed", "n_spans"])

    by_text = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return Repeats(
        of_text.where("n > 1").select("text_key"),
        touched.where("n = 1").select("text_key", "bytes").join(by_text, "text_key")
        .select("text_key", "bytes", "spans")
        .mapInArrow(cut, "text_key binary, kept binary, n_removed long, n_spans long"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages taken out of ``text``, all other columns as they are.

    Documents that have no text left go. A character that was cut through leaves a replacement
    mark for its remaining bytes.
    """
    found = find_repeats(docs, length)
    keyed = docs.select(text_key(F.col("text")).alias("_key"), F.struct(*docs.columns).alias("_doc"))
    left = (keyed.join(found.copied.withColumnRenamed("text_key", "_key"), "_key", "left_anti")
            .join(found.cut.select(F.col("text_key").alias("_key"), "kept"), "_key", "left")
            .where("kept is null or length(kept) > 0"))
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select(*[F.when(F.col("kept").isNull(), F.col("_doc.text")).otherwise(whole)
                         .alias("text") if c == "text" else F.col("_doc")[c].alias(c)
                         for c in docs.columns])


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, what it loses, and the digest of what is left."""
    docs = read(spark, source_dir, "documents")
    found = find_repeats(docs)
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole"))
    empty = hashlib.sha256(b"").hexdigest()
    return (sizes.join(found.copied.withColumn("gone", F.lit(True)), "text_key", "left")
            .join(found.cut.withColumn("left", F.sha2("kept", 256)).drop("kept"), "text_key", "left")
            .select("doc_id", "n_bytes",
                    F.when(F.col("gone"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0)))
                    .cast("long").alias("n_removed"),
                    F.when(F.col("gone"), 1).otherwise(F.coalesce("n_spans", F.lit(0)))
                    .cast("long").alias("n_spans"),
                    F.when(F.col("gone"), empty).otherwise(F.coalesce("left", "whole"))
                    .alias("kept_sha256")))
