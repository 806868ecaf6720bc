"""Candidate and model-table jobs over a folder of source tables.

Each job has a reference query (``*_SQL``) in DuckDB's dialect over views named after the
source tables; the test suite runs both and compares rows. Cohort jobs default to the
subjects reported within the last 30 days of the reports table, and model jobs to the
as-of date :data:`riskscope.plans.DEFAULT_AS_OF`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.operators import profiles as ops
from riskscope.operators.history import usable_history
from riskscope.operators.model_table import model_table, split_counts as count_split
from riskscope.operators.model_table import split_sides, what_if_rows as to_what_if
from riskscope.plans import DEFAULT_AS_OF
from riskscope.plans.cohorts import recently_reported
from riskscope.sources.tables import load_sources

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Shared fragments first.

AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

RECENT_COHORT_SQL = """
SELECT DISTINCT subject_id FROM reports
WHERE reported_at >= (SELECT max(reported_at) FROM reports) - INTERVAL 30 DAY
"""

ACTIVE_OPTIONS_SQL = """
SELECT option_id, option_name FROM intervention_options WHERE is_inactive = 0
"""

SUBJECT_CASE_SCORES_SQL = """
SELECT DISTINCT s.subject_id, s.gender, s.birth_date, s.marital_status_id, s.residence_id,
       c.case_id, c.classification, c.theme_id, a.score_parent_id, a.score
FROM subjects s
JOIN reports r ON r.subject_id = s.subject_id
JOIN cases c ON c.case_id = r.case_id
JOIN area_scores a ON a.score_parent_id = c.case_id
WHERE c.theme_id IS NOT NULL AND s.marital_status_id IS NOT NULL AND s.residence_id IS NOT NULL
"""

CANDIDATES_SQL = """
SELECT DISTINCT o.option_id, s.subject_id, s.gender, s.birth_date, s.marital_status_id,
       s.residence_id, c.case_id, c.classification, c.theme_id, a.score_parent_id, a.score
FROM subjects s
JOIN reports r ON r.subject_id = s.subject_id
JOIN cases c ON c.case_id = r.case_id
JOIN area_scores a ON a.score_parent_id = c.case_id
CROSS JOIN intervention_options o
WHERE o.is_inactive = 0
  AND c.theme_id IS NOT NULL AND s.marital_status_id IS NOT NULL AND s.residence_id IS NOT NULL
"""

SUBJECT_CANDIDATES_SQL = f"""
SELECT * FROM ({CANDIDATES_SQL}) cand
WHERE subject_id IN ({RECENT_COHORT_SQL})
"""

CANDIDATE_COUNTS_SQL = f"""
SELECT subject_id, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases,
       count(DISTINCT option_id) AS n_options
FROM ({CANDIDATES_SQL}) cand
GROUP BY subject_id
"""

AGE_SQL_TEMPLATE = """CAST(year({d}) - year({b})
    - CASE WHEN month({d}) * 100 + day({d}) < month({b}) * 100 + day({b}) THEN 1 ELSE 0 END
    AS INTEGER)"""

WHAT_IF_ROWS_SQL = f"""
SELECT option_id, subject_id, gender, birth_date, marital_status_id, residence_id, case_id,
       classification, theme_id, score_parent_id, score, 1 AS goal_reached, 'Nee' AS reoffended,
       {AGE_SQL_TEMPLATE.format(d=AS_OF_SQL, b='birth_date')} AS age
FROM ({SUBJECT_CANDIDATES_SQL}) k
"""

PARSED_BIRTH_SQL = """coalesce(
    CAST(try_strptime(trim(birth_date), '%Y-%m-%d %H:%M:%S') AS DATE),
    CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE))"""

LABEL_SQL = """CASE lower(trim(reoffended)) WHEN 'ja' THEN 'Ja' WHEN 'nee' THEN 'Nee' END"""

USABLE_HISTORY_SQL = f"""
SELECT option_id, subject_id, gender, {PARSED_BIRTH_SQL} AS birth_date, marital_status_id,
       residence_id, case_id, classification, theme_id, score_parent_id, score, goal_reached,
       {LABEL_SQL} AS reoffended
FROM outcome_history
WHERE {LABEL_SQL} IS NOT NULL AND {PARSED_BIRTH_SQL} IS NOT NULL
  AND option_id IS NOT NULL AND gender IS NOT NULL AND marital_status_id IS NOT NULL
  AND residence_id IS NOT NULL AND classification IS NOT NULL AND theme_id IS NOT NULL
  AND score IS NOT NULL AND goal_reached IS NOT NULL
"""

HISTORY_UNION_SQL = f"""
SELECT *, {AGE_SQL_TEMPLATE.format(d=AS_OF_SQL, b='birth_date')} AS age, false AS is_candidate
FROM ({USABLE_HISTORY_SQL}) h
UNION ALL
SELECT *, true AS is_candidate FROM ({WHAT_IF_ROWS_SQL}) w
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT CASE WHEN subject_id IN ({RECENT_COHORT_SQL}) THEN 'score' ELSE 'train' END AS side,
       subject_id, count(*) AS n_rows
FROM ({HISTORY_UNION_SQL}) u
WHERE subject_id IS NOT NULL
GROUP BY 1, 2
"""

SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE subject_id IS NOT NULL
                        AND subject_id NOT IN ({RECENT_COHORT_SQL})) AS train_rows,
       count(*) FILTER (WHERE subject_id IN ({RECENT_COHORT_SQL})) AS score_rows
FROM ({HISTORY_UNION_SQL}) u
"""

# ---------------------------------------------------------------------------------------
# Jobs.


def active_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The intervention options currently offered (is_inactive = 0)."""
    return ops.active_options(load_sources(spark, source_dir).intervention_options)


def subject_case_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete subject profiles per case score, before pairing with options."""
    t = load_sources(spark, source_dir)
    return ops.subject_case_scores(t.subjects, t.reports, t.cases, t.area_scores)


def candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete profile per case score paired with every active option, distinct."""
    t = load_sources(spark, source_dir)
    return ops.candidates(t.subjects, t.reports, t.cases, t.area_scores, t.intervention_options)


def subject_candidates(spark: SparkSession, source_dir: str,
                       cohort: DataFrame | None = None) -> DataFrame:
    """Candidate rows of a cohort only (default: recently reported subjects)."""
    t = load_sources(spark, source_dir)
    who = cohort if cohort is not None else recently_reported(t.reports)
    return ops.candidates(t.subjects, t.reports, t.cases, t.area_scores,
                          t.intervention_options, who)


def candidate_counts_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate rows, distinct cases and options per subject with candidates.

    Computed from the profiles and the active-option count rather than the expanded
    candidate rows: rows = profiles x options, so the product is never materialised.
    """
    t = load_sources(spark, source_dir)
    profiles = ops.subject_case_scores(t.subjects, t.reports, t.cases, t.area_scores)
    n_active = ops.active_options(t.intervention_options).agg(F.count(F.lit(1)).alias("_k"))
    per_subject = profiles.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_profiles"), F.countDistinct("case_id").alias("n_cases"))
    return (per_subject.crossJoin(F.broadcast(n_active)).where(F.col("_k") > 0)
            .select("subject_id", (F.col("_profiles") * F.col("_k")).alias("n_rows"),
                    "n_cases", F.col("_k").alias("n_options")))


def what_if_rows(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """A cohort's candidate rows as model rows: goal reached, placeholder label, age."""
    return to_what_if(subject_candidates(spark, source_dir, cohort), as_of)


def history_union(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usable history and a cohort's what-if rows stacked by name, marked by origin."""
    t = load_sources(spark, source_dir)
    who = cohort if cohort is not None else recently_reported(t.reports)
    cand = ops.candidates(t.subjects, t.reports, t.cases, t.area_scores,
                          t.intervention_options, who)
    return model_table(usable_history(t.outcome_history), to_what_if(cand, as_of), as_of)


def holdout_split(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per (side, subject): 'score' for the cohort, 'train' for other known subjects."""
    t = load_sources(spark, source_dir)
    who = cohort if cohort is not None else recently_reported(t.reports)
    table = history_union(spark, source_dir, who, as_of)
    return (split_sides(table, who).groupBy("side", "subject_id")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def split_counts(spark: SparkSession, source_dir: str, cohort: DataFrame | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """The model table's total, training-side and scoring-side row counts."""
    t = load_sources(spark, source_dir)
    who = cohort if cohort is not None else recently_reported(t.reports)
    return count_split(history_union(spark, source_dir, who, as_of), who)
