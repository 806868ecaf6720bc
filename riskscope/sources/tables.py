"""Parquet source tables, read with declared types.

Every reader projects and casts to the schema in :mod:`riskscope.schema`, so a job never
depends on inferred types, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.schema import SOURCE_SCHEMAS
from riskscope.session import table_path


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def name_and_type(df: DataFrame, names, schema) -> DataFrame:
    """Name a result set's columns by position, then cast them to the declared types."""
    return conform(df.toDF(*names), schema)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(source_dir, name)), schema)


@dataclass(frozen=True)
class SourceTables:
    subjects: DataFrame
    cases: DataFrame
    reports: DataFrame
    area_scores: DataFrame
    intervention_options: DataFrame
    outcome_history: DataFrame


def load_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """Lazily open the six source tables of one folder."""
    return SourceTables(**{name: read_table(spark, source_dir, name) for name in SOURCE_SCHEMAS})
