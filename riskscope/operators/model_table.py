"""The model table: usable history stacked with a cohort's what-if rows, and its split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.dates import age_in_years
from riskscope.operators.history import history_with_age
from riskscope.schema import FEATURE_INPUTS, LABEL_NO, MODEL_COLUMNS, MODEL_TYPES

MODEL_TABLE_COLUMNS = MODEL_COLUMNS + ("age", "is_candidate")


def what_if_rows(candidate_rows: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Candidate rows as model rows: goal reached, a placeholder 'Nee' label, age at as_of."""
    return candidate_rows.select(
        *[F.col(c).cast(MODEL_TYPES[c]) for c in candidate_rows.columns if c in MODEL_TYPES],
        F.lit(1).cast("int").alias("goal_reached"),
        F.lit(LABEL_NO).alias("reoffended"),
        age_in_years("birth_date", as_of).alias("age"),
    ).select(*MODEL_COLUMNS, "age")


def model_table(history: DataFrame, what_if: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Usable history (is_candidate false) stacked by name with what-if rows (true)."""
    past = history_with_age(history, as_of).withColumn("is_candidate", F.lit(False))
    now = what_if.withColumn("is_candidate", F.lit(True))
    typed = [F.col(c).cast(MODEL_TYPES[c]).alias(c) for c in MODEL_COLUMNS + ("age",)]
    return (past.select(*typed, "is_candidate")
            .unionByName(now.select(*typed, "is_candidate")))


def complete_features(df: DataFrame) -> DataFrame:
    """Rows whose ten model inputs are all present."""
    cond = F.lit(True)
    for c in FEATURE_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def incomplete_features(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in FEATURE_INPUTS:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def split_sides(table: DataFrame, cohort: DataFrame) -> DataFrame:
    """Tag each row 'score' (subject in the cohort), 'train' (other non-NULL id) or drop it.

    The split is by id, not random, so no subject is on both sides. The cohort is joined
    in as a flag column; a small cohort is broadcast by adaptive execution once measured.
    """
    flag = cohort.select("subject_id").distinct().withColumn("_in_cohort", F.lit(True))
    tagged = table.join(flag, "subject_id", "left")
    side = F.when(F.col("_in_cohort"), F.lit("score")).when(
        F.col("subject_id").isNotNull(), F.lit("train"))
    return tagged.withColumn("side", side).where(F.col("side").isNotNull()).drop("_in_cohort")


def flag_cohort(table: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add ``in_cohort``: whether the row's subject is in the cohort (joined once)."""
    flag = cohort.select("subject_id").distinct().withColumn("in_cohort", F.lit(True))
    return (table.join(flag, "subject_id", "left")
            .withColumn("in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False))))


def flagged_training_side(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("subject_id").isNotNull() & ~F.col("in_cohort"))


def flagged_scoring_side(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("in_cohort"))


def flagged_split_counts(flagged: DataFrame) -> DataFrame:
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("subject_id").isNotNull() & ~F.col("in_cohort")).alias("train_rows"),
        F.count_if(F.col("in_cohort")).alias("score_rows"),
    )


def split_counts(table: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row: total rows, training-side rows and scoring-side rows, in one aggregation."""
    flag = cohort.select("subject_id").distinct().withColumn("_in_cohort", F.lit(True))
    tagged = table.join(flag, "subject_id", "left")
    in_k = F.coalesce(F.col("_in_cohort"), F.lit(False))
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("subject_id").isNotNull() & ~in_k).alias("train_rows"),
        F.count_if(in_k).alias("score_rows"),
    )
