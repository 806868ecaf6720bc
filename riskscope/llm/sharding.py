"""Deal documents into shards of equal length in a reproducible random order.

Rows get global numbers 0 to n - 1 in the order of their ids. A keyed Feistel permutation of
these numbers is the shuffle: a number is split into two digits of base a and b, with a * b
barely over n, and every round adds a hash of one digit to the other, which can be undone. A
result of n or more is permuted again until it falls below n (cycle walking), so 0 to n - 1
map onto themselves. Row number, shard and slot can be computed from each other without the
table: :func:`permuted` gives a row's position, and with ``back`` the row at a position.

Only built-in column functions are used, and only ids, sizes and checksums are moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

ROUNDS = 4
ROW_OVERHEAD = 16  # bytes a row takes in a shard besides its text


def _permuted_once(x: Column, a: int, b: int, seed: int, back: bool) -> Column:
    def noise(k: Column, digit: Column, base: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), k, digit), F.lit(base))

    def forth_round(s: Column, k: Column) -> Column:
        left = F.pmod(s["left"] + noise(k, s["right"], a), F.lit(a))
        return F.struct(left.alias("left"), F.pmod(
            s["right"] + noise(k, left, b), F.lit(b)).alias("right"))

    def back_round(s: Column, k: Column) -> Column:
        right = F.pmod(s["right"] - noise(k, s["left"], b), F.lit(b))
        return F.struct(F.pmod(s["left"] - noise(k, right, a), F.lit(a)).alias("left"),
                        right.alias("right"))

    digits = F.struct(F.call_function("div", x, F.lit(b)).cast("long").alias("left"),
                      (x % F.lit(b)).cast("long").alias("right"))
    order = range(ROUNDS)[::-1] if back else range(ROUNDS)
    return F.aggregate(F.array(*map(F.lit, order)), digits, back_round if back else forth_round,
                       lambda s: s["left"] * F.lit(b) + s["right"])


def permuted(x: Column, n: int, seed: int, back: bool = False) -> Column:
    """The position of row number ``x`` among ``n`` shuffled rows, or the way back."""
    a = max(1, math.isqrt(n))
    b = max(1, -(-n // a))

    def walk(p: Column, _: Column) -> Column:
        return F.when(p < n, p).otherwise(_permuted_once(p, a, b, seed, back))

    first = F.aggregate(F.array(*map(F.lit, range(3))),
                        _permuted_once(x.cast("long"), a, b, seed, back), walk)
    # At most a * b - n < a numbers lie outside, so a walk ends within a steps. The long loop
    # is only evaluated for the rare row that three steps don't bring back.
    return F.transform(F.array(first), lambda p: F.when(p < n, p).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(a)), p, walk)))[0]


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """The rows with their global number ``row`` in the given order, and how many there are.

    Rows are sorted across many tasks; the counts of earlier tasks are then added, of which
    there is one per task.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_0"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    total = placed.count()
    return (placed.join(F.broadcast(starts), "_task")
            .withColumn("row", F.col("_before") + F.col("_at") - F.col("_0"))
            .select(*rows.columns, "row")), total


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text, ...).

    Shards are numbered from 0 and differ by one row at most; slots of a shard are numbered
    from 0 without gaps. The result depends on the set of rows and the seed, not on how the
    input is split into files or tasks. NULL text has no bytes; NULL ids sort first and take
    part like any other; repeated rows each get a slot; an empty table gives an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows, n = numbered(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + F.lit(ROW_OVERHEAD)).alias("size"),
        F.crc32(text).alias("text_crc32")), ["doc_id", "text_crc32", "size"])
    return (rows.withColumn("position", permuted(F.col("row"), n, seed))
            .select("doc_id", "size", "text_crc32",
                    (F.col("position") % n_shards).cast("int").alias("shard"),
                    F.call_function("div", F.col("position"), F.lit(n_shards))
                    .cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, source_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard and slot. Row counts are what the shuffle balances, so the law is
    ``rows``; adding a shard deals all rows anew, so there is no grown_shard."""
    return (assign_shards(read(spark, source_dir, "documents"), n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
