"""Jobs over the outcome export: load, quarantine, repeats, base rates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.dates import age_in_years, parse_birth_text
from riskscope.operators import history as ops
from riskscope.plans import DEFAULT_AS_OF
from riskscope.plans.profiles import (AGE_SQL_TEMPLATE, AS_OF_SQL, LABEL_SQL, PARSED_BIRTH_SQL,
                                      USABLE_HISTORY_SQL)
from riskscope.schema import CATEGORICAL_INPUTS, LABEL_YES
from riskscope.session import scratch_path
from riskscope.sources.tables import load_sources

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

HISTORY_EXPORT_LOAD_SQL = USABLE_HISTORY_SQL

HISTORY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN {LABEL_SQL} IS NULL THEN 'bad_label'
      WHEN {PARSED_BIRTH_SQL} IS NULL THEN 'bad_birth_date'
      WHEN option_id IS NULL OR gender IS NULL OR marital_status_id IS NULL
        OR residence_id IS NULL OR classification IS NULL OR theme_id IS NULL
        OR score IS NULL OR goal_reached IS NULL THEN 'null_feature'
    END AS reason
  FROM outcome_history) q
WHERE reason IS NOT NULL
"""

HISTORY_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM outcome_history GROUP BY ALL HAVING count(*) > 1
"""

PARSE_BIRTH_DATE_SQL = f"""
SELECT birth_date AS birth_text, {PARSED_BIRTH_SQL} AS birth_date
FROM (SELECT DISTINCT birth_date FROM outcome_history) t
"""

AGE_YEARS_SQL = f"""
SELECT subject_id, birth_date, {AGE_SQL_TEMPLATE.format(d=AS_OF_SQL, b='birth_date')} AS age
FROM subjects
"""

LABEL_RATE_BY_OPTION_SQL = f"""
SELECT option_id, goal_reached, count(*) AS n_rows,
       count(*) FILTER (WHERE reoffended = 'Ja') AS n_reoffended,
       count(*) FILTER (WHERE reoffended = 'Ja') / count(*) AS rate
FROM ({USABLE_HISTORY_SQL}) h
GROUP BY option_id, goal_reached
"""

OPTION_CATALOGUE_REPORT_SQL = f"""
SELECT o.option_id, o.option_name,
       CASE o.is_inactive WHEN 0 THEN 'active' WHEN 1 THEN 'inactive' ELSE 'unflagged' END AS status,
       coalesce(h.n_rows, 0) AS n_rows, coalesce(h.n_subjects, 0) AS n_subjects,
       h.goal_rate, h.reoffence_rate
FROM intervention_options o
LEFT JOIN (
  SELECT option_id, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects,
         avg(goal_reached) AS goal_rate,
         avg(CASE WHEN reoffended = 'Ja' THEN 1.0 ELSE 0.0 END) AS reoffence_rate
  FROM ({USABLE_HISTORY_SQL}) u GROUP BY option_id) h
ON h.option_id = o.option_id
"""

AGE_BAND_SQL = """CASE WHEN age < 18 THEN 'under_18' WHEN age < 25 THEN '18_24'
    WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
    ELSE '55_plus' END"""

AGE_BAND_RATES_SQL = f"""
SELECT {AGE_BAND_SQL} AS age_band, goal_reached, count(*) AS n_rows,
       count(*) FILTER (WHERE reoffended = 'Ja') AS n_reoffended,
       count(*) FILTER (WHERE reoffended = 'Ja') / count(*) AS rate
FROM (SELECT *, {AGE_SQL_TEMPLATE.format(d=AS_OF_SQL, b='birth_date')} AS age
      FROM ({USABLE_HISTORY_SQL}) u) h
GROUP BY 1, 2
"""

INACTIVE_OPTION_HISTORY_SQL = """
SELECT h.option_id,
       CASE WHEN o.option_id IS NULL THEN 'unknown' WHEN o.is_inactive = 1 THEN 'inactive'
            ELSE 'unflagged' END AS status,
       count(*) AS n_rows, count(DISTINCT h.subject_id) AS n_subjects
FROM outcome_history h
LEFT JOIN intervention_options o ON o.option_id = h.option_id
WHERE o.option_id IS NULL OR o.is_inactive = 1 OR o.is_inactive IS NULL
GROUP BY 1, 2
"""

HISTORY_SUBJECT_DRIFT_SQL = f"""
WITH j AS (
  SELECT h.subject_id,
         h.gender IS DISTINCT FROM s.gender AS d_gender,
         h.marital_status_id IS DISTINCT FROM s.marital_status_id AS d_marital,
         h.residence_id IS DISTINCT FROM s.residence_id AS d_residence,
         {PARSED_BIRTH_SQL.replace('birth_date', 'h.birth_date')} IS DISTINCT FROM s.birth_date AS d_birth
  FROM outcome_history h JOIN subjects s ON s.subject_id = h.subject_id)
SELECT subject_id, 'gender' AS column_name, count(*) AS n_rows FROM j WHERE d_gender GROUP BY 1
UNION ALL
SELECT subject_id, 'marital_status_id', count(*) FROM j WHERE d_marital GROUP BY 1
UNION ALL
SELECT subject_id, 'residence_id', count(*) FROM j WHERE d_residence GROUP BY 1
UNION ALL
SELECT subject_id, 'birth_date', count(*) FROM j WHERE d_birth GROUP BY 1
"""

# ---------------------------------------------------------------------------------------
# Jobs.


def _loaded(spark, source_dir):
    return ops.usable_history(load_sources(spark, source_dir).outcome_history)


def history_export_load(spark: SparkSession, source_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write the export's usable rows (13 model columns, repeats kept) to ``clean`` and the others,
    with their reason, to ``quarantine``; return the clean table.

    Both are folders of ``output_dir`` (default: a new one under the shared checkpoint folder).
    """
    folder = output_dir or scratch_path(spark, "history-load")
    ops.write_history_load(load_sources(spark, source_dir).outcome_history,
                           f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean")


def history_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows the load rejects, as stored, with the first reason."""
    return ops.quarantined_history(load_sources(spark, source_dir).outcome_history)


def history_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows occurring more than once, with their number of copies."""
    return ops.exact_repeats(load_sources(spark, source_dir).outcome_history)


def parse_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct birth-date text of the export and the date it parses to (or NULL)."""
    raw = load_sources(spark, source_dir).outcome_history
    texts = raw.select(F.col("birth_date").alias("birth_text")).distinct()
    return texts.select("birth_text", parse_birth_text("birth_text").alias("birth_date"))


def age_years(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every subject's age in completed years at the as-of date."""
    subjects = load_sources(spark, source_dir).subjects
    return subjects.select("subject_id", "birth_date",
                           age_in_years("birth_date", as_of).alias("age"))


def _rates(df: DataFrame, *keys: str) -> DataFrame:
    return (df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reoffended") == LABEL_YES).alias("n_reoffended"))
        .withColumn("rate", F.col("n_reoffended") / F.col("n_rows")))


def label_rate_by_option(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed reoffence rate per (option, goal reached) over usable history."""
    return _rates(_loaded(spark, source_dir), "option_id", "goal_reached")


def option_catalogue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per catalogue option: status, use, goal rate and reoffence rate."""
    t = load_sources(spark, source_dir)
    usage = ops.usable_history(t.outcome_history).groupBy("option_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("subject_id").alias("n_subjects"),
        F.avg("goal_reached").alias("goal_rate"),
        F.avg((F.col("reoffended") == LABEL_YES).cast("double")).alias("reoffence_rate"))
    status = (F.when(F.col("is_inactive") == 0, "active")
              .when(F.col("is_inactive") == 1, "inactive").otherwise("unflagged"))
    return (t.intervention_options.join(usage, "option_id", "left")
            .select("option_id", "option_name", status.alias("status"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects"),
                    "goal_rate", "reoffence_rate"))


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a < 18, "under_18").when(a < 25, "18_24").when(a < 35, "25_34")
            .when(a < 45, "35_44").when(a < 55, "45_54").otherwise("55_plus"))


def age_band_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Observed reoffence rate by age band at the as-of date and goal outcome."""
    rows = _loaded(spark, source_dir).withColumn(
        "age_band", age_band(age_in_years("birth_date", as_of)))
    return _rates(rows, "age_band", "goal_reached")


def inactive_option_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows for retired, unflagged or unknown options, counted per option."""
    t = load_sources(spark, source_dir)
    per_option = t.outcome_history.groupBy("option_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("subject_id").alias("n_subjects"))
    catalogue = t.intervention_options.select("option_id", "is_inactive", F.lit(True).alias("_known"))
    status = (F.when(F.col("_known").isNull(), "unknown")
              .when(F.col("is_inactive") == 1, "inactive")
              .when(F.col("is_inactive").isNull(), "unflagged"))
    return (per_option.join(catalogue, "option_id", "left")
            .where(F.col("_known").isNull() | F.col("is_inactive").isNull()
                   | (F.col("is_inactive") == 1))
            .select("option_id", status.alias("status"), "n_rows", "n_subjects"))


def history_subject_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (subject, attribute): export rows whose copied value differs from the subject."""
    t = load_sources(spark, source_dir)
    s = t.subjects.select("subject_id", F.col("gender").alias("_g"),
                          F.col("marital_status_id").alias("_m"),
                          F.col("residence_id").alias("_r"), F.col("birth_date").alias("_b"))
    joined = t.outcome_history.join(s, "subject_id")
    flags = {
        "gender": ~F.col("gender").eqNullSafe(F.col("_g")),
        "marital_status_id": ~F.col("marital_status_id").eqNullSafe(F.col("_m")),
        "residence_id": ~F.col("residence_id").eqNullSafe(F.col("_r")),
        "birth_date": ~parse_birth_text("birth_date").eqNullSafe(F.col("_b")),
    }
    # Aggregate per subject first (partial aggregation before the shuffle), then unpivot.
    per_subject = joined.groupBy("subject_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in flags.items()])
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("n_rows")) for name in flags
    ])).alias("cell")
    return (per_subject.select("subject_id", cells)
            .select("subject_id", "cell.column_name", "cell.n_rows")
            .where(F.col("n_rows") > 0))


# Relative standard deviation of the distinct-count sketches: well inside a 5% error bound.
APPROX_RSD = 0.01


def approx_subjects_per_option(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and sketch-estimated distinct subjects per option, over the raw export."""
    raw = load_sources(spark, source_dir).outcome_history
    return raw.groupBy("option_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("subject_id", APPROX_RSD).alias("approx_subjects"))


def approx_category_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated distinct values of each categorical input, in one pass.

    The inputs are unpivoted into (column, value text) cells and sketched per column, so
    each aggregation buffer holds one sketch rather than one per column.
    """
    raw = load_sources(spark, source_dir).outcome_history
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in CATEGORICAL_INPUTS])).alias("cell")
    return (raw.select(cells).select("cell.column_name", "cell.value")
            .groupBy("column_name")
            .agg(F.approx_count_distinct("value", APPROX_RSD).alias("approx_distinct")))


# percentile_approx accuracy: rank error at most n / accuracy, i.e. 0.1% of an option's rows.
QUANTILE_ACCURACY = 1000


def age_quantiles_by_option(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact rows and approximate median and 90th-percentile age per option."""
    rows = _loaded(spark, source_dir).withColumn("age", age_in_years("birth_date", as_of))
    q = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("option_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("option_id", "n_rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))
