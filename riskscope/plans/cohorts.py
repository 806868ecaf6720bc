"""Which subjects a scoring request covers.

A cohort is a one-column DataFrame of ``subject_id``; it stays in the plan (joined, not
collected), so a cohort can be as large as the subjects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.operators.profiles import subject_case_scores
from riskscope.sources.tables import SourceTables

# A subject is "recently reported" when reported within this many days of the newest report.
RECENT_DAYS = 30


def recently_reported(reports: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Subjects named by a report within ``days`` of the newest reported_at."""
    newest = reports.agg(F.max("reported_at").alias("_newest"))
    return (reports.crossJoin(F.broadcast(newest))
            .where(F.col("reported_at") >= F.col("_newest") - F.make_dt_interval(F.lit(days)))
            .select("subject_id").distinct())


def latest_scorable_subject(tables: SourceTables) -> DataFrame:
    """The subject with candidate rows whose newest report is the latest (ties: lower id)."""
    profiled = subject_case_scores(tables.subjects, tables.reports, tables.cases,
                                   tables.area_scores).select("subject_id").distinct()
    newest = (tables.reports.join(profiled, "subject_id", "left_semi")
              .groupBy("subject_id").agg(F.max("reported_at").alias("_newest")))
    return (newest.orderBy(F.col("_newest").desc(), F.col("subject_id").asc())
            .limit(1).select("subject_id"))


def single_subject(spark, subject_id: int) -> DataFrame:
    return spark.range(1).select(F.lit(int(subject_id)).cast("long").alias("subject_id"))
