"""Continuously load outcome export files into the clean history and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscope.operators.history import quarantined_history, usable_history
from riskscope.schema import OUTCOME_HISTORY


def read_export_stream(spark: SparkSession, landing_dir: str, file_format: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(OUTCOME_HISTORY).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace this batch's partition of a table (idempotent when a batch is replayed)."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_history_ingest(spark: SparkSession, landing_dir: str, clean_dir: str,
                         quarantine_dir: str, checkpoint_dir: str, file_format: str = "parquet",
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest; each micro-batch appends its usable rows and its rejected rows."""
    raw = read_export_stream(spark, landing_dir, file_format, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_partition(usable_history(batch), batch_id, clean_dir)
        write_batch_partition(quarantined_history(batch), batch_id, quarantine_dir)
        batch.unpersist()

    writer = (raw.writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")
