"""Encoding vocabulary and feature layout, computed as relational plans.

The vector the forest is trained on is built by MLlib (see :mod:`riskscope.operators.forest`);
these plans state the same encoding as tables so it can be inspected and checked: the
frequency index of every category value, the label index, the slot layout of the one-hot
vector and each history row's non-zero slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscope.functions.dates import age_in_years
from riskscope.operators.ranking import number_within_groups
from riskscope.session import checkpoint_root
from riskscope.schema import CATEGORICAL_INPUTS, LABEL_NO, LABEL_YES, NUMERIC_INPUTS

MAX_BROADCAST_VALUES = 100_000


def category_counts(history: DataFrame, columns=CATEGORICAL_INPUTS) -> DataFrame:
    """(column_name, value, n_rows) for every non-NULL value, values as exact text."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("cell")
    return (history.select(cells).select("cell.column_name", "cell.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def category_index(history: DataFrame, columns=CATEGORICAL_INPUTS) -> DataFrame:
    """Frequency index per column: most frequent value 0, ties by value text (binary order)."""
    counts = category_counts(history, columns)
    return number_within_groups(
        counts, "column_name", [F.col("n_rows").desc(), F.col("value").asc()], out_col="idx"
    ).select("column_name", "value", "n_rows", "idx")


def label_index(history: DataFrame, placeholders: int = 0) -> DataFrame:
    """Class order of the model: the more frequent label is 0, ties by text ('Ja' first).

    ``placeholders`` what-if rows labelled 'Nee' count towards the order, as they do when
    the label indexer is fitted on history and what-if rows together.
    """
    spark = history.sparkSession
    both = spark.createDataFrame([(LABEL_YES, 0), (LABEL_NO, placeholders)],
                                 "label string, extra long")
    counts = history.groupBy(F.col("reoffended").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = (both.join(counts, "label", "left")
              .select("label", (F.coalesce("n", F.lit(0)) + F.col("extra")).alias("n_rows")))
    # Two rows only: a plain window is fine here.
    order = Window.orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return totals.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def _block_offsets(index: DataFrame, columns) -> DataFrame:
    spark = index.sparkSession
    position = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                     "column_name string, block int")
    widths = index.groupBy("column_name").agg(F.count(F.lit(1)).alias("width"))
    blocks = position.join(widths, "column_name", "left").fillna(0, ["width"])
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per categorical column: a tiny table.
    return blocks.withColumn("offset", F.coalesce(F.sum("width").over(before), F.lit(0)).cast("int"))


def feature_slots(index: DataFrame, columns=CATEGORICAL_INPUTS,
                  numeric=NUMERIC_INPUTS) -> DataFrame:
    """Slot of every category value (block offset + idx), then one slot per numeric input."""
    offsets = _block_offsets(index, columns)
    cat = (index.join(F.broadcast(offsets.select("column_name", "offset")), "column_name")
           .select("column_name", "value", (F.col("offset") + F.col("idx")).cast("int").alias("slot")))
    total = offsets.agg(F.sum("width").cast("int").alias("total"))
    spark = index.sparkSession
    nums = spark.createDataFrame([(c, i) for i, c in enumerate(numeric)],
                                 "column_name string, pos int")
    num = (nums.crossJoin(F.broadcast(total))
           .select("column_name", F.lit(None).cast("string").alias("value"),
                   (F.col("total") + F.col("pos")).cast("int").alias("slot")))
    return cat.unionByName(num)


def feature_vectors(history: DataFrame, as_of: dt.date | str | None,
                    columns=CATEGORICAL_INPUTS) -> DataFrame:
    """Non-zero (slot, value) entries of each history row's one-hot feature vector.

    Each categorical column is joined to its slice of the slot table. A slice is broadcast once
    it is known to be short; a long one, such as case ids, is shuffled.
    """
    checkpoint_root(history.sparkSession)
    index = category_index(history, columns)
    # Used by ten joins below: written once to the shared folder instead of re-ranked per join.
    slots = feature_slots(index, columns).checkpoint()
    labels = label_index(history).select(F.col("label").alias("reoffended"),
                                         F.col("idx").alias("label_idx"))
    rows = history.withColumn("age", age_in_years("birth_date", as_of))
    sizes = {r.column_name: r["count"] for r in slots.groupBy("column_name").count().collect()}
    for c in columns:
        vocab = slots.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_text"), F.col("slot").alias(f"_{c}_slot"))
        if sizes.get(c, 0) <= MAX_BROADCAST_VALUES:
            vocab = F.broadcast(vocab)
        rows = rows.join(vocab, F.col(c).cast("string") == F.col(f"_{c}_text"))
    numeric = slots.where(F.col("value").isNull())
    goal_slot = numeric.where(F.col("column_name") == "goal_reached").select(
        F.col("slot").alias("_goal_slot"))
    age_slot = numeric.where(F.col("column_name") == "age").select(F.col("slot").alias("_age_slot"))
    rows = rows.crossJoin(F.broadcast(goal_slot)).crossJoin(F.broadcast(age_slot))
    rows = rows.join(F.broadcast(labels), "reoffended", "left")
    cat_slots = F.array(*[F.col(f"_{c}_slot") for c in columns])
    cat_vals = F.array_repeat(F.lit(1.0), len(columns))
    goal = F.col("goal_reached").cast("double")
    age = F.col("age").cast("double")
    empty_i = F.array().cast(T.ArrayType(T.IntegerType()))
    empty_d = F.array().cast(T.ArrayType(T.DoubleType()))
    slot_arr = F.concat(cat_slots,
                        F.when(goal != 0, F.array("_goal_slot")).otherwise(empty_i),
                        F.when(age != 0, F.array("_age_slot")).otherwise(empty_i))
    val_arr = F.concat(cat_vals,
                       F.when(goal != 0, F.array(goal)).otherwise(empty_d),
                       F.when(age != 0, F.array(age)).otherwise(empty_d))
    return rows.select("subject_id", "case_id", "option_id",
                       slot_arr.alias("slots"), val_arr.alias("vals"),
                       F.col("label_idx").cast("int").alias("label_idx"))
