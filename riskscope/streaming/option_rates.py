"""Per-option reoffence rates kept current while export rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscope.operators.history import usable_history
from riskscope.schema import LABEL_YES
from riskscope.streaming.history_ingest import read_export_stream


def start_option_rates(spark: SparkSession, landing_dir: str, rates_dir: str,
                       checkpoint_dir: str, file_format: str = "parquet",
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts per (option, goal reached) in streaming state; each batch rewrites
    the small rates table from the full state, so a replay rewrites the same result."""
    rows = usable_history(read_export_stream(spark, landing_dir, file_format, max_files_per_trigger))
    counts = rows.groupBy("option_id", "goal_reached").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reoffended") == LABEL_YES).alias("n_reoffended"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("rate", F.col("n_reoffended") / F.col("n_rows"))
         .write.mode("overwrite").parquet(rates_dir))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
