"""The history export delivered as CSV with a header, read with declared types."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscope.schema import OUTCOME_HISTORY

CORRUPT_COLUMN = "_corrupt_record"
ROWS_PER_FILE = 500_000


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (one line is read)."""
    first = spark.read.option("header", "false").csv(path).limit(1).collect()
    if not first:
        return [f.name for f in OUTCOME_HISTORY.fields]
    return [str(v).strip() for v in first[0]]


def read_history_csv(spark: SparkSession, path: str, schema: T.StructType = OUTCOME_HISTORY) -> DataFrame:
    """Typed rows from CSV files with a header; columns are matched by header name.

    No type inference: each column gets its declared type, in the file's column order, and
    the result is returned in the schema's order. Lines that do not parse keep their text
    in ``_corrupt_record`` (NULL for good lines).
    """
    by_name = {f.name: f for f in schema.fields}
    names = header_columns(spark, path)
    unknown = [n for n in names if n not in by_name]
    if unknown:
        raise ValueError(f"unexpected CSV columns: {unknown}")
    file_schema = T.StructType([by_name[n] for n in names]
                               + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    # Texts may hold line breaks, so a file is read by one task: deliver large exports in parts.
    df = (spark.read.schema(file_schema).option("header", "true").option("mode", "PERMISSIVE")
          .option("multiLine", "true").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path))
    return df.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields], CORRUPT_COLUMN)


def count_unparsed_lines(rows: DataFrame) -> int:
    """Lines kept only as text because they did not parse.

    Spark answers questions about the corrupt-record column only over parsed rows, so the
    rows are persisted (memory, then disk) once; later use of ``rows`` reads that copy.
    """
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    return rows.where(F.col(CORRUPT_COLUMN).isNotNull()).count()


def write_history_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV with a header, keeping leading and trailing spaces (Spark trims by default).

    A file is later read by one task, so none gets more than ``rows_per_file`` rows.
    """
    (df.write.mode("overwrite").option("header", "true").option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').csv(path))
