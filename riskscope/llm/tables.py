"""The input tables of the package's queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscope.session import table_path


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))
