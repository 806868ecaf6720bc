"""Count new reports per day as they arrive, with rows that come too late set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscope.operators.lateness import daily_report_counts, flag_late_reports
from riskscope.schema import REPORTS
from riskscope.streaming.history_ingest import write_batch_partition


def start_daily_reports(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                        max_delay_days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Start the counts. Files land in loaded_at order, rows with equal loaded_at together.

    Each micro-batch takes all files that have landed and writes its own partition of
    ``counts``, ``late`` (the rows set aside) and ``newest`` (the greatest reported_at), so a
    replayed batch replaces what it wrote. A batch judges its rows by the batches before it.
    """
    reported_at = REPORTS["reported_at"].dataType

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        newest = None
        if batch_id:
            newest = (spark.read.schema("newest string, batch_id long").parquet(f"{output_dir}/newest")
                      .where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0])
        batch = batch.persist()
        flagged = flag_late_reports(batch, max_delay_days,
                                    seen_before=F.lit(newest).cast(reported_at))
        write_batch_partition(daily_report_counts(flagged), batch_id, f"{output_dir}/counts")
        write_batch_partition(flagged.where("late").drop("late"), batch_id, f"{output_dir}/late")
        write_batch_partition(batch.agg(F.date_format(F.max("reported_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
                                        .alias("newest")), batch_id, f"{output_dir}/newest")
        batch.unpersist()

    writer = (spark.readStream.schema(REPORTS).parquet(landing_dir).writeStream
              .foreachBatch(count_batch).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """(day, n_reports) over all batches. Copies of a report arrive together, so counts add up."""
    return (spark.read.parquet(f"{output_dir}/counts").groupBy("day")
            .agg(F.sum("n_reports").alias("n_reports")))
