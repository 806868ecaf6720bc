"""Candidate rows delivered as text records without column names.

A record is a line with a JSON array of texts, one for each column of the candidate query in its
order. JSON keeps line breaks and quotes inside a text, and NULL apart from empty text. Names and
types follow from the position alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscope.schema import CANDIDATE_COLUMNS, MODEL_TYPES

CANDIDATE_SCHEMA = T.StructType([T.StructField(c, MODEL_TYPES[c]) for c in CANDIDATE_COLUMNS])
_FILE_ROWS = 500_000
NOT_A_RECORD = "not_a_record"
WRONG_LENGTH = "wrong_number_of_fields"
_SHAPES = {"int": r"^-?[0-9]+$", "bigint": r"^-?[0-9]+$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


@dataclass(frozen=True)
class Extract:
    """``rows``: the typed table; ``set_aside`` (record, reason): records that don't fit, whole."""

    rows: DataFrame
    set_aside: DataFrame


def write_extract(rows: DataFrame, path: str) -> None:
    """Write rows as records, one line each, in compressed files of at most ``_FILE_ROWS`` records, since
    such a file is read by one task."""
    fields = F.array(*[F.col(f"`{c}`").cast("string") for c in rows.columns])
    (rows.select(F.to_json(fields).alias("value")).write.option("maxRecordsPerFile", _FILE_ROWS)
     .text(path, compression="gzip"))


def _typed(text: Column, field: T.StructField) -> Column:
    """The text as a value of the field's type, or NULL if it is none."""
    kind = field.dataType.simpleString()
    return F.when(text.rlike(_SHAPES[kind]), text.try_cast(field.dataType)) if kind in _SHAPES else text


def read_extract(records: DataFrame, schema: T.StructType = CANDIDATE_SCHEMA) -> Extract:
    """Split records (value) into typed rows and those set aside, with the reason.

    Integers are plain decimals and dates ``yyyy-MM-dd``; a value that the column's type can't hold
    sets its record aside as ``not_<type>:<column>``. Repeated records stay.
    """
    fields = F.from_json("value", "array<string>")
    parts = records.select("value", fields.alias("fields"))
    reason = (F.when(F.col("fields").isNull() | ~F.col("value").rlike(r"^\s*\["), NOT_A_RECORD)
              .when(F.size("fields") != len(schema), WRONG_LENGTH))
    typed = []
    for k, field in enumerate(schema.fields):
        text = F.get("fields", F.lit(k))
        value = _typed(text, field)
        typed.append(value.alias(field.name))
        if field.dataType != T.StringType():
            reason = reason.when(text.isNotNull() & value.isNull(), f"not_{field.dataType.simpleString()}:{field.name}")
    judged = parts.withColumn("reason", reason)
    return Extract(judged.where("reason is null").select(*typed),
                   judged.where("reason is not null").select(F.col("value").alias("record"), "reason"))


def load_extract(spark: SparkSession, path: str, rows_dir: str, set_aside_dir: str) -> None:
    """Write the typed rows of the records at ``path`` and, apart from them, those that don't fit."""
    found = read_extract(spark.read.text(path))
    found.rows.write.mode("overwrite").parquet(rows_dir)
    found.set_aside.write.mode("overwrite").parquet(set_aside_dir)
