"""Streams over files the test lands itself: results equal the batch jobs after a restart."""

import glob
import os

from pyspark.sql import functions as F
from riskscope.operators.history import quarantined_history, usable_history
from riskscope.operators.lateness import daily_report_counts, flag_late_reports
from riskscope.operators.profiles import candidates
from riskscope.sources.tables import read_table
from riskscope.streaming.daily_reports import read_daily_reports, start_daily_reports
from riskscope.streaming.history_ingest import read_batch_table, start_history_ingest
from riskscope.streaming.option_rates import start_option_rates

EXPORT_DDL = ("option_id int, parent_intervention_id long, subject_id long, gender string, "
              "birth_date string, marital_status_id int, residence_id int, case_id long, "
              "classification string, theme_id int, score_parent_id long, score int, "
              "problem_option_id int, goal_reached int, reoffended string")


def export_rows():
    good = (7, 1, 10, "M", "1980-01-02 00:00:00", 1, 5, 100, "theft", 2, 100, 3, 4, 1, "Ja")
    rows = [good, good,  # an exact repeat
            (7, 1, 11, "f ", "1981-03-04", 2, 5, 101, "Theft ", 2, 101, 4, None, 0, " nee"),
            (8, 2, 12, "X", "31/12/1985", 1, 6, 102, "fraud", 3, 102, 1, 1, 0, "Nee"),
            (8, 2, 13, "M", "1979-05-06 00:00:00", None, 6, 103, "fraud", 3, 103, 2, 1, 1, "JA"),
            (9, 3, 14, "F", "", 1, 6, 104, "drugs", 1, 104, 5, 1, 1, "onbekend"),
            (9, 3, 15, "F", None, 1, 6, 105, "drugs", 1, 105, 5, 1, 1, None),
            (9, 3, 16, "F", "1996-02-29 00:00:00", 3, 7, 106, "drugs", 1, 106, 2, 2, 1, "Nee")]
    return rows


def land(df, landing, staging, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, name))
    os.makedirs(landing, exist_ok=True)
    for f in glob.glob(os.path.join(staging, name, "part-*.parquet")):
        os.rename(f, os.path.join(landing, f"{name}.parquet"))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_ingest_and_rates_restart(spark, scratch_dir):
    # Made-up export rows for the test, including repeats, bad labels, bad dates and NULLs.
    rows = spark.createDataFrame(export_rows() * 3, EXPORT_DDL)
    parts = [rows.where(F.col("subject_id") % 3 == i) for i in range(3)]
    landing, staging = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "stage")
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quar")
    rates = os.path.join(scratch_dir, "rates")

    def run():
        start_history_ingest(spark, landing, clean, quarantine,
                             os.path.join(scratch_dir, "ck1")).awaitTermination()
        start_option_rates(spark, landing, rates,
                           os.path.join(scratch_dir, "ck2")).awaitTermination()

    land(parts[0], landing, staging, "p0")
    land(parts[1], landing, staging, "p1")
    run()
    run()  # a restart with nothing new lands nothing twice
    land(parts[2], landing, staging, "p2")
    run()
    assert multiset(read_batch_table(spark, clean)) == multiset(usable_history(rows))
    assert multiset(read_batch_table(spark, quarantine)) == multiset(quarantined_history(rows))
    want = {(r.option_id, r.goal_reached): (r.n, r.j) for r in usable_history(rows)
            .groupBy("option_id", "goal_reached")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reoffended") == "Ja").alias("j"))
            .collect()}
    got = {(r.option_id, r.goal_reached): (r.n_rows, r.n_reoffended)
           for r in spark.read.parquet(rates).collect()}
    assert got == want


def test_daily_reports_equal_the_batch_job_after_a_restart(spark, tiny_dir, scratch_dir):
    reports = read_table(spark, tiny_dir, "reports")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    middle = F.lit("2021-01-01").cast("date")
    for part in (F.col("loaded_at") < middle, F.col("loaded_at") >= middle):
        reports.where(part).write.mode("append").parquet(landing)
        start_daily_reports(spark, landing, out, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    flagged = flag_late_reports(reports)
    assert multiset(read_daily_reports(spark, out)) == multiset(daily_report_counts(flagged))
    late = spark.read.parquet(f"{out}/late").drop("batch_id")
    assert multiset(late) == multiset(flagged.where("late").drop("late").select(late.columns))
    assert spark.read.parquet(f"{out}/counts").select("batch_id").distinct().count() == 2
