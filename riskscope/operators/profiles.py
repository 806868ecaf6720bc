"""Candidate rows: complete subject profiles per case score, paired with active options.

The plan deduplicates each input before joining instead of the exploded result:
subjects and cases are unique by id, so distinct report pairs joined with distinct case
scores already give distinct profiles, and pairing distinct profiles with distinct options
gives distinct candidates. The option pairing is the only product in the plan; the
catalogue side is broadcast after its size is checked, with a salted join beyond that size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscope.schema import CANDIDATE_COLUMNS

PROFILE_COLUMNS = tuple(c for c in CANDIDATE_COLUMNS if c != "option_id")

# Largest option catalogue paired in by broadcast; above it the pairing is a salted join.
MAX_BROADCAST_OPTIONS = 100_000


def active_options(options: DataFrame) -> DataFrame:
    """Options currently offered: is_inactive equal to 0 (NULL and 1 are not active)."""
    return options.where(F.col("is_inactive") == 0).select("option_id", "option_name")


def cohort_frame(spark: SparkSession, subject_ids: Iterable[int]) -> DataFrame:
    """A one-column DataFrame of subject ids, the form every cohort parameter takes."""
    rows = [(int(s),) for s in dict.fromkeys(subject_ids)]
    schema = T.StructType([T.StructField("subject_id", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


def _restrict(df: DataFrame, cohort: DataFrame | None) -> DataFrame:
    if cohort is None:
        return df
    return df.join(cohort.select("subject_id").distinct(), "subject_id", "left_semi")


def complete_subjects(subjects: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Subjects with the attributes a profile requires (marital status and residence)."""
    kept = subjects.where(F.col("marital_status_id").isNotNull() & F.col("residence_id").isNotNull())
    return _restrict(
        kept.select("subject_id", "gender", "birth_date", "marital_status_id", "residence_id"),
        cohort)


def report_pairs(reports: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Distinct (subject_id, case_id) pairs; redelivered and repeated reports collapse."""
    return _restrict(reports.select("subject_id", "case_id"), cohort).distinct()


def distinct_case_scores(area_scores: DataFrame) -> DataFrame:
    """Distinct (score_parent_id, score); equal scores in different life areas collapse."""
    return area_scores.select("score_parent_id", "score").distinct()


def subject_case_scores(subjects: DataFrame, reports: DataFrame, cases: DataFrame,
                        area_scores: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Complete profiles: subjects ⋈ reports ⋈ cases ⋈ scores, distinct over ten columns.

    Rows need non-NULL theme, marital status and residence; other NULLs pass. Reports or
    scores naming a missing subject or case, and cases without scores, give nothing.
    """
    people = complete_subjects(subjects, cohort)
    pairs = report_pairs(reports, cohort)
    themed = cases.where(F.col("theme_id").isNotNull()).select("case_id", "classification", "theme_id")
    scores = distinct_case_scores(area_scores)
    profiles = (pairs.join(people, "subject_id")
                .join(themed, "case_id")
                .join(scores, F.col("case_id") == F.col("score_parent_id")))
    return profiles.select(*PROFILE_COLUMNS)


def pair_with_options(profiles: DataFrame, options: DataFrame) -> DataFrame:
    """Every row paired with every option (the what-if expansion); option_id comes first."""
    opts = options.select("option_id")
    n_options = opts.count()
    if n_options <= MAX_BROADCAST_OPTIONS:
        paired = profiles.crossJoin(F.broadcast(opts))
    else:
        # Replicate the options once per salt and spread profiles over the salts, so the
        # product runs in many tasks without broadcasting an unbounded side.
        salts = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_opts = opts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        hashed = [name for name, kind in profiles.dtypes if not kind.startswith("map")]
        salted_profiles = profiles.withColumn(
            "_salt", F.pmod(F.xxhash64(*hashed), F.lit(salts)).cast("int"))
        paired = salted_profiles.join(salted_opts, "_salt").drop("_salt")
    return paired.select("option_id", *profiles.columns)


def candidates(subjects: DataFrame, reports: DataFrame, cases: DataFrame, area_scores: DataFrame,
               options: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """All what-if candidate rows (optionally for a cohort of subject ids only)."""
    profiles = subject_case_scores(subjects, reports, cases, area_scores, cohort)
    return pair_with_options(profiles, active_options(options))


def subjects_with_candidates(subjects: DataFrame, reports: DataFrame, cases: DataFrame,
                             area_scores: DataFrame, options: DataFrame) -> DataFrame:
    """Distinct subject ids that have at least one candidate row."""
    profiles = subject_case_scores(subjects, reports, cases, area_scores)
    has_option = active_options(options).limit(1).select(F.lit(1).alias("_one"))
    return (profiles.select("subject_id").distinct()
            .crossJoin(F.broadcast(has_option)).select("subject_id"))
