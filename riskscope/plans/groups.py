"""Subject groups linked through shared cases, and the daily report feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscope.operators.graph import co_reported_groups as groups_of
from riskscope.operators.lateness import daily_report_counts, flag_late_reports
from riskscope.sources.tables import load_sources

DAILY_REPORTS_LATE_CUT_SQL = """
WITH arrivals AS (SELECT loaded_at, max(reported_at) AS m FROM reports GROUP BY loaded_at),
seen AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM arrivals),
flagged AS (SELECT r.*, coalesce(r.reported_at < s.seen_max - INTERVAL 30 DAY, false) AS late
            FROM reports r JOIN seen s ON s.loaded_at = r.loaded_at)
SELECT CAST(reported_at AS DATE) AS day, count(DISTINCT report_id) AS n_reports
FROM flagged WHERE NOT late GROUP BY 1
"""


LATE_REPORTS_SQL = """
WITH arrivals AS (SELECT loaded_at, max(reported_at) AS m FROM reports GROUP BY loaded_at),
seen AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM arrivals)
SELECT r.report_id, r.subject_id, r.case_id, r.reported_at, r.loaded_at
FROM reports r JOIN seen s ON s.loaded_at = r.loaded_at
WHERE r.reported_at < s.seen_max - INTERVAL 30 DAY
"""


def co_reported_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subject's group (smallest linked subject id) and the group's size."""
    t = load_sources(spark, source_dir)
    return groups_of(t.subjects, t.reports)


def daily_reports_late_cut(spark: SparkSession, source_dir: str,
                           max_delay_days: int = 30) -> DataFrame:
    """Daily distinct new reports, rows arriving more than 30 days late set aside."""
    flagged = flag_late_reports(load_sources(spark, source_dir).reports, max_delay_days)
    return daily_report_counts(flagged)


def late_reports(spark: SparkSession, source_dir: str, max_delay_days: int = 30) -> DataFrame:
    """The quarantined late report rows."""
    flagged = flag_late_reports(load_sources(spark, source_dir).reports, max_delay_days)
    return flagged.where("late").select("report_id", "subject_id", "case_id", "reported_at",
                                        "loaded_at")
