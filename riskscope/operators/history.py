"""Loading the raw outcome export into typed, usable history rows.

Each export row gets a rejection reason (or none) in one projection; the clean table and
the quarantine are two filters on that projection, so every input row lands in exactly one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.dates import age_in_years, parse_birth_text
from riskscope.functions.labels import normalise_label
from riskscope.schema import MODEL_COLUMNS, OUTCOME_HISTORY

# Columns that must be present for a history row to be usable as a training example.
REQUIRED_FEATURES = (
    "option_id", "gender", "marital_status_id", "residence_id", "classification", "theme_id",
    "score", "goal_reached",
)

REASON_BAD_LABEL = "bad_label"
REASON_BAD_BIRTH_DATE = "bad_birth_date"
REASON_NULL_FEATURE = "null_feature"


def rejection_reason() -> Column:
    """First reason a raw export row cannot be used, or NULL when it can."""
    any_null = F.lit(False)
    for name in REQUIRED_FEATURES:
        any_null = any_null | F.col(name).isNull()
    return (F.when(normalise_label("reoffended").isNull(), F.lit(REASON_BAD_LABEL))
            .when(parse_birth_text("birth_date").isNull(), F.lit(REASON_BAD_BIRTH_DATE))
            .when(any_null, F.lit(REASON_NULL_FEATURE)))


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", rejection_reason())


def usable_history(raw: DataFrame) -> DataFrame:
    """Typed history of the 13 model columns; repeats kept, unusable rows left out."""
    kept = with_reason(raw).where(F.col("reason").isNull())
    return kept.select(
        *[
            parse_birth_text("birth_date").alias("birth_date") if c == "birth_date"
            else normalise_label("reoffended").alias("reoffended") if c == "reoffended"
            else F.col(c)
            for c in MODEL_COLUMNS
        ])


def quarantined_history(raw: DataFrame) -> DataFrame:
    """Export rows the load rejects, as stored, with the first reason that holds."""
    return (with_reason(raw).where(F.col("reason").isNotNull())
            .select(*[f.name for f in OUTCOME_HISTORY.fields], "reason"))


def history_with_age(history: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return history.withColumn("age", age_in_years("birth_date", as_of))


def write_history_load(raw: DataFrame, clean_path: str, quarantine_path: str,
                       mode: str = "overwrite") -> None:
    """Write the clean history table and the quarantine table."""
    usable_history(raw).write.mode(mode).parquet(clean_path)
    quarantined_history(raw).write.mode(mode).parquet(quarantine_path)


def exact_repeats(raw: DataFrame) -> DataFrame:
    """Distinct export rows (all columns, NULL equal to NULL) occurring twice or more."""
    cols = [f.name for f in OUTCOME_HISTORY.fields]
    return (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
