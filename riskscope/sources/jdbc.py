"""Parallel reads of a source table from a relational database over JDBC.

The id range is read first (one row: min and max), then the table is read in
``num_partitions`` ranges of the id column. Spark's first and last ranges are open-ended,
so rows outside the bounds are still read exactly once; NULL ids land in the first range.
The reader only issues SELECT statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.sources.tables import conform


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str,
              properties: dict | None = None) -> tuple[int, int]:
    query = f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}"
    row = (spark.read.format("jdbc").option("url", url).option("query", query)
           .options(**(properties or {})).load().collect()[0])
    lo, hi = row[0], row[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_table_in_ranges(spark: SparkSession, url: str, table: str, id_column: str,
                         num_partitions: int, schema=None, properties: dict | None = None,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    lo, hi = bounds or id_bounds(spark, url, table, id_column, properties)
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", id_column).option("lowerBound", str(lo))
          .option("upperBound", str(max(hi, lo + 1))).option("numPartitions", str(num_partitions))
          .options(**(properties or {})).load())
    if schema is not None:
        df = conform(df.select(*[F.col(c).alias(c.lower()) for c in df.columns]), schema)
    return df


def land_table(df: DataFrame, output_dir: str) -> None:
    """Write the copy as a Parquet table."""
    df.write.mode("overwrite").parquet(output_dir)
