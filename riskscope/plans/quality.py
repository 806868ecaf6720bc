"""Completeness and consistency reports run before a scoring run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.validate import all_meet_minimum, meets_minimum
from riskscope.operators import profiles as ops
from riskscope.operators.history import usable_history
from riskscope.plans.profiles import CANDIDATES_SQL, USABLE_HISTORY_SQL
from riskscope.schema import SOURCE_SCHEMAS
from riskscope.sources.tables import load_sources, read_table

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({f.name}) AS n_null FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items() for f in schema.fields)

ORPHAN_REPORTS_SQL = """
SELECT DISTINCT r.report_id, r.subject_id, r.case_id,
       CASE WHEN s.subject_id IS NULL AND c.case_id IS NULL THEN 'both'
            WHEN s.subject_id IS NULL THEN 'subject' ELSE 'case' END AS missing
FROM reports r
LEFT JOIN subjects s ON s.subject_id = r.subject_id
LEFT JOIN cases c ON c.case_id = r.case_id
WHERE s.subject_id IS NULL OR c.case_id IS NULL
"""

REPEATED_REPORTS_SQL = """
SELECT subject_id, case_id, count(DISTINCT report_id) AS n_reports, count(*) AS n_rows,
       min(reported_at) AS first_reported_at
FROM reports GROUP BY subject_id, case_id
HAVING count(DISTINCT report_id) > 1 OR count(*) > 1
"""

CASES_WITHOUT_SCORES_SQL = """
SELECT c.case_id, c.opened_at,
       EXISTS (SELECT 1 FROM reports r WHERE r.case_id = c.case_id) AS reported
FROM cases c
WHERE NOT EXISTS (SELECT 1 FROM area_scores a WHERE a.score_parent_id = c.case_id)
"""

SUBJECT_HISTORY_COVERAGE_SQL = f"""
SELECT s.subject_id, coalesce(cc.n, 0) AS n_candidate_rows, coalesce(hh.n, 0) AS n_history_rows
FROM subjects s
LEFT JOIN (SELECT subject_id, count(*) AS n FROM ({CANDIDATES_SQL}) c GROUP BY 1) cc
  ON cc.subject_id = s.subject_id
LEFT JOIN (SELECT subject_id, count(*) AS n FROM ({USABLE_HISTORY_SQL}) h GROUP BY 1) hh
  ON hh.subject_id = s.subject_id
"""

SUBJECTS_WITHOUT_CANDIDATES_SQL = f"""
SELECT s.subject_id,
  CASE WHEN (SELECT count(*) FROM intervention_options WHERE is_inactive = 0) = 0
         THEN 'no_active_option'
       WHEN s.marital_status_id IS NULL OR s.residence_id IS NULL THEN 'missing_attribute'
       WHEN NOT EXISTS (SELECT 1 FROM reports r WHERE r.subject_id = s.subject_id) THEN 'no_report'
       WHEN NOT EXISTS (SELECT 1 FROM reports r JOIN cases c ON c.case_id = r.case_id
                        WHERE r.subject_id = s.subject_id AND c.theme_id IS NOT NULL) THEN 'no_case'
       ELSE 'no_scores' END AS reason
FROM subjects s
WHERE NOT EXISTS (SELECT 1 FROM ({CANDIDATES_SQL}) k WHERE k.subject_id = s.subject_id)
"""

# The checks the registered validation jobs run: gender text at least one character long,
# and both subject codes at least 1.
VALIDATE_MINIMUM_SQL = """
SELECT subject_id AS row_id, coalesce(length(gender) >= 1, false) AS ok FROM subjects
"""

VALIDATE_ALL_SQL = """
SELECT coalesce(bool_and(ok), true) AS all_pass, count(*) FILTER (WHERE NOT ok) AS n_failing_rows
FROM (SELECT coalesce(marital_status_id >= 1, false) AND coalesce(residence_id >= 1, false) AS ok
      FROM subjects) t
"""

# ---------------------------------------------------------------------------------------
# Jobs.


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per (table, column) over the six source tables; one scan per table."""
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        df = read_table(spark, source_dir, table)
        one_row = df.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_null"))
            for f in schema.fields])).alias("cell")
        parts.append(one_row.select(F.lit(table).alias("table_name"), "_n", cells).select(
            "table_name", "cell.column_name", F.col("_n").alias("n_rows"), "cell.n_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reports naming a subject or case that does not exist."""
    t = load_sources(spark, source_dir)
    known_s = t.subjects.select("subject_id", F.lit(True).alias("_s"))
    known_c = t.cases.select("case_id", F.lit(True).alias("_c"))
    flagged = (t.reports.select("report_id", "subject_id", "case_id")
               .join(known_s, "subject_id", "left").join(known_c, "case_id", "left")
               .where(F.col("_s").isNull() | F.col("_c").isNull()))
    missing = (F.when(F.col("_s").isNull() & F.col("_c").isNull(), "both")
               .when(F.col("_s").isNull(), "subject").otherwise("case"))
    # Rows sharing a report_id are copies, so one row per report id is exact.
    return (flagged.select("report_id", "subject_id", "case_id", missing.alias("missing"))
            .dropDuplicates(["report_id"]))


def repeated_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """(subject, case) pairs reported under several ids or delivered more than once."""
    reports = load_sources(spark, source_dir).reports
    return (reports.groupBy("subject_id", "case_id").agg(
        F.countDistinct("report_id").alias("n_reports"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("reported_at").alias("first_reported_at"))
        .where((F.col("n_reports") > 1) | (F.col("n_rows") > 1)))


def cases_without_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases with no life-area score row, and whether any report names them."""
    t = load_sources(spark, source_dir)
    unscored = t.cases.join(t.area_scores.select(F.col("score_parent_id").alias("case_id")),
                            "case_id", "left_anti")
    reported = t.reports.select("case_id").distinct().withColumn("reported", F.lit(True))
    return (unscored.join(reported, "case_id", "left")
            .select("case_id", "opened_at",
                    F.coalesce("reported", F.lit(False)).alias("reported")))


def subject_history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subject: candidate rows it would be scored on and usable history rows it adds."""
    t = load_sources(spark, source_dir)
    profiles = ops.subject_case_scores(t.subjects, t.reports, t.cases, t.area_scores)
    n_active = ops.active_options(t.intervention_options).agg(F.count(F.lit(1)).alias("_k"))
    cand = (profiles.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_p"))
            .crossJoin(F.broadcast(n_active))
            .select("subject_id", (F.col("_p") * F.col("_k")).alias("_cand")))
    hist = usable_history(t.outcome_history).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_hist"))
    return (t.subjects.select("subject_id")
            .join(cand, "subject_id", "left").join(hist, "subject_id", "left")
            .select("subject_id",
                    F.coalesce("_cand", F.lit(0)).cast("long").alias("n_candidate_rows"),
                    F.coalesce("_hist", F.lit(0)).cast("long").alias("n_history_rows")))


def subjects_without_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects with no candidate row and the first reason why."""
    t = load_sources(spark, source_dir)
    profiled = ops.subject_case_scores(t.subjects, t.reports, t.cases, t.area_scores).select(
        "subject_id").distinct()
    n_active = ops.active_options(t.intervention_options).agg(F.count(F.lit(1)).alias("_k"))
    reported = t.reports.select("subject_id").distinct().withColumn("_reported", F.lit(True))
    themed_cases = t.cases.where(F.col("theme_id").isNotNull()).select("case_id")
    with_case = (t.reports.select("subject_id", "case_id").join(themed_cases, "case_id", "left_semi")
                 .select("subject_id").distinct().withColumn("_has_case", F.lit(True)))
    base = (t.subjects.select("subject_id", "marital_status_id", "residence_id")
            .crossJoin(F.broadcast(n_active))
            .join(profiled.withColumn("_profiled", F.lit(True)), "subject_id", "left")
            .where(F.col("_profiled").isNull() | (F.col("_k") == 0))
            .join(reported, "subject_id", "left").join(with_case, "subject_id", "left"))
    reason = (F.when(F.col("_k") == 0, "no_active_option")
              .when(F.col("marital_status_id").isNull() | F.col("residence_id").isNull(),
                    "missing_attribute")
              .when(F.col("_reported").isNull(), "no_report")
              .when(F.col("_has_case").isNull(), "no_case")
              .otherwise("no_scores"))
    return base.select("subject_id", reason.alias("reason"))


def validate_column(table: DataFrame, column: str, kind: str, n) -> DataFrame:
    """One row per table row: its first column as row_id and whether ``column`` passes."""
    ok = meets_minimum(table, column, kind, n)
    return table.select(F.col(table.columns[0]).alias("row_id"), ok.alias("ok"))


def validate_columns(table: DataFrame, columns: Sequence[str], kind: str, n) -> DataFrame:
    """A single verdict: every row passes for every listed column, and failing rows."""
    ok = all_meet_minimum(table, columns, kind, n)
    return table.select(ok.alias("_ok")).agg(
        F.coalesce(F.bool_and("_ok"), F.lit(True)).alias("all_pass"),
        F.count_if(~F.col("_ok")).alias("n_failing_rows"))


def validate_minimum(spark: SparkSession, source_dir: str, table: str = "subjects",
                     column: str = "gender", kind: str = "text", n=1) -> DataFrame:
    """Check one column of a source table (default: gender text is non-empty)."""
    return validate_column(read_table(spark, source_dir, table), column, kind, n)


def validate_all(spark: SparkSession, source_dir: str, table: str = "subjects",
                 columns: Sequence[str] = ("marital_status_id", "residence_id"),
                 kind: str = "integer", n=1) -> DataFrame:
    """One verdict for several columns of a source table (default: both codes >= 1)."""
    return validate_columns(read_table(spark, source_dir, table), columns, kind, n)
