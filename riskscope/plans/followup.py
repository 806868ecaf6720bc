"""What was known when a report was filed, and how long it takes until the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.operators.as_of import greatest_known
from riskscope.operators.ranking import number_within_groups
from riskscope.session import stored
from riskscope.sources.tables import load_sources

KNOWN_SCORES_AT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT report_id, subject_id, case_id, reported_at, loaded_at FROM reports),
known AS (
  SELECT r.report_id, r.subject_id, s.*
  FROM r JOIN area_scores s ON s.score IS NOT NULL AND s.loaded_at <= r.reported_at
  WHERE s.score_parent_id = r.case_id
     OR s.score_parent_id IN (SELECT o.case_id FROM r o WHERE o.subject_id = r.subject_id
                              AND o.report_id <> r.report_id AND o.loaded_at <= r.reported_at))
SELECT report_id, life_area_id, subject_id, score_parent_id AS case_id, score_id, score, scored_at
FROM known
QUALIFY row_number() OVER (PARTITION BY report_id, life_area_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

TIME_TO_NEXT_REPORT_SQL = """
WITH starts AS (
  SELECT subject_id, case_id, min(reported_at) AS at FROM reports GROUP BY ALL),
spans AS (
  SELECT s.case_id, min(n.at) IS NOT NULL AS ended,
         CAST(floor(epoch(coalesce(min(n.at), (SELECT max(reported_at) FROM reports)) - s.at) / 86400) AS INT) AS days
  FROM starts s LEFT JOIN starts n ON n.subject_id = s.subject_id AND n.at > s.at
  GROUP BY s.subject_id, s.case_id, s.at),
lengths AS (
  SELECT theme_id, days, count(*) AS n, count(*) FILTER (WHERE ended) AS n_ended
  FROM spans JOIN cases USING (case_id) GROUP BY ALL),
followed AS (
  SELECT *, sum(n) OVER (PARTITION BY theme_id ORDER BY days DESC) AS n_followed FROM lengths)
SELECT theme_id, days, CAST(n_followed AS BIGINT) AS n_followed, n_ended,
       product(1 - n_ended / n_followed) OVER (PARTITION BY theme_id ORDER BY days) AS share_free
FROM followed WHERE n_ended > 0
"""


def known_scores_at_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest score of each life area that was known about a person when a report was filed.

    Known are scores loaded by then, of the report's own case or of a case that another report,
    loaded by then, names for the same person.
    """
    t = load_sources(spark, source_dir)
    reports = stored(t.reports.dropDuplicates(["report_id"]), "reports")
    latest = F.struct("scored_at", "score_id", "score_parent_id", "score").alias("value")
    scores = t.area_scores.where("score is not null").select(
        F.col("score_parent_id").alias("case_id"), "life_area_id", "loaded_at", latest)
    filed = reports.select("report_id", "subject_id", "case_id", F.col("reported_at").alias("at"))
    # A report's own case counts however late the report was loaded.
    areas_of_case = scores.select("case_id", "life_area_id").distinct()
    own = greatest_known(filed.join(areas_of_case, "case_id"), scores.withColumnRenamed("loaded_at", "at"),
                         ["case_id", "life_area_id"])
    first_named = reports.groupBy("subject_id", "case_id").agg(F.min("loaded_at").alias("named_at"))
    of_person = stored(first_named.join(scores, "case_id").groupBy(
        "subject_id", "life_area_id", F.greatest("named_at", "loaded_at").alias("at"))
        .agg(F.max("value").alias("value")), "scores-of-people")
    areas_of_person = of_person.select("subject_id", "life_area_id").distinct()
    others = greatest_known(filed.drop("case_id").join(areas_of_person, "subject_id"), of_person,
                            ["subject_id", "life_area_id"])
    found = ["report_id", "life_area_id", "subject_id", "known"]
    return (own.select(*found).unionByName(others.select(*found))
            .groupBy("report_id", "life_area_id", "subject_id").agg(F.max("known").alias("known"))
            .select("report_id", "life_area_id", "subject_id", F.col("known.score_parent_id").alias("case_id"),
                    "known.score_id", "known.score", "known.scored_at"))


def time_to_next_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of people still free of a new report by days since a report, for each theme.

    People not followed until a new report count for as long as they were followed (the
    product-limit estimate).
    """
    t = load_sources(spark, source_dir)
    starts = stored(t.reports.groupBy("subject_id", "case_id").agg(F.min("reported_at").alias("at")), "starts")
    last = t.reports.agg(F.max("reported_at").alias("last"))
    times = number_within_groups(starts.select("subject_id", "at").distinct(), "subject_id", [F.asc("at")])
    times = stored(times, "start-times")
    following = times.select("subject_id", (F.col("idx") - 1).alias("idx"), F.col("at").alias("next_at"))
    until_next = times.join(following, ["subject_id", "idx"], "left").drop("idx")
    day = F.floor(F.timestamp_diff("SECOND", "at", F.coalesce("next_at", "last")) / 86400).cast("int")
    lengths = (starts.join(until_next, ["subject_id", "at"]).crossJoin(F.broadcast(last))
               .join(t.cases.select("case_id", "theme_id"), "case_id")
               .groupBy("theme_id", day.alias("days"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("next_at").alias("n_ended")))
    # One row per theme and day from here on.
    of_theme = Window.partitionBy("theme_id")
    followed = lengths.withColumn("n_followed", F.sum("n").over(of_theme.orderBy(F.desc("days"))))
    free = F.product(1 - F.col("n_ended") / F.col("n_followed")).over(of_theme.orderBy("days"))
    return followed.where("n_ended > 0").select("theme_id", "days", "n_followed", "n_ended", free.alias("share_free"))
