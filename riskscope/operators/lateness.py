"""Late arrivals in the report feed and daily counts without them.

Reports arrive in loaded_at order; rows with equal loaded_at arrive together. A row is late
when its reported_at is more than ``max_delay`` before the greatest reported_at among rows
that arrived strictly earlier. The running maximum is computed in two levels so no single
task holds the feed: per arrival bucket (an hour of loaded_at) the maximum and the prefix
over earlier buckets (a small table, one row per hour), then within each bucket a window
over the bucket's distinct arrival times only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_late_reports(reports: DataFrame, max_delay_days: int = 30,
                      bucket: str = "hour", seen_before: Column | None = None) -> DataFrame:
    """Add ``late`` (boolean) to every report row. ``seen_before`` is the greatest reported_at that
    arrived before all of ``reports``, if any did."""
    arrivals = (reports.groupBy("loaded_at").agg(F.max("reported_at").alias("_arrival_max"))
                .withColumn("_bucket", F.date_trunc(bucket, "loaded_at")))
    per_bucket = arrivals.groupBy("_bucket").agg(F.max("_arrival_max").alias("_bucket_max"))
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per hour of arrivals: a small table ordered in one task.
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_before"))
    earlier_in_bucket = (Window.partitionBy("_bucket").orderBy("loaded_at")
                         .rowsBetween(Window.unboundedPreceding, -1))
    bound = (arrivals.withColumn("_within", F.max("_arrival_max").over(earlier_in_bucket))
             .join(prefix, "_bucket")
             .select("loaded_at", F.greatest("_within", "_before").alias("_seen_max")))
    if seen_before is not None:
        bound = bound.withColumn("_seen_max", F.greatest("_seen_max", seen_before))
    limit = F.col("_seen_max") - F.make_dt_interval(F.lit(max_delay_days))
    return (reports.join(bound, "loaded_at")
            .withColumn("late", F.coalesce(F.col("reported_at") < limit, F.lit(False)))
            .drop("_seen_max"))


def daily_report_counts(flagged: DataFrame) -> DataFrame:
    """Distinct report ids per day of reported_at over rows that are not late."""
    return (flagged.where(~F.col("late"))
            .groupBy(F.to_date("reported_at").alias("day"))
            .agg(F.countDistinct("report_id").alias("n_reports")))
