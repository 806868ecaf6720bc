"""Alarms on a changing reoffence rate: a planted change, restarts, and repeated batches."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from riskscope.streaming.rate_alarm import phases, read_phases, start_rate_alarm

EXPORT = ("option_id int, parent_intervention_id long, subject_id long, gender string, birth_date string, "
          "marital_status_id int, residence_id int, case_id long, classification string, theme_id int, "
          "score_parent_id long, score int, problem_option_id int, goal_reached int, reoffended string")


def planted(seed=5):
    """Made-up people of option 1, whose rate jumps after 400 people, and option 2, whose rate stays."""
    rng = random.Random(seed)
    return [(option, case, rng.random() < (0.9 if option == 1 and case >= 400 else 0.4))
            for case in range(700) for option in (1, 2)]


def test_a_planted_change_raises_one_alarm_also_after_a_restart(spark, scratch_dir):
    people, begin = planted(), dt.datetime(2020, 1, 1)
    spark.createDataFrame([(c, "theft", 1, begin + dt.timedelta(days=c), None) for c in range(700)],
                          "case_id long, classification string, theme_id int, opened_at timestamp_ntz, "
                          "closed_at timestamp_ntz").write.parquet(os.path.join(scratch_dir, "cases.parquet"))
    # Two rows for each person, of which one may say Ja; and rows of a case that doesn't exist.
    rows = [(option, 1, 10_000 + case, "M", "1980-01-02", 1, 5, case, "theft", 2, case, score, 1, 1, label)
            for option, case, yes in [*people, *[(1, 5_000, True)] * 300]
            for score, label in ((1, "Nee"), (2, "Ja" if yes else "Nee"))]
    export = spark.createDataFrame(rows, EXPORT)
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "checkpoint"))
    for first, last in ((0, 150), (150, 405), (405, 10_000)):
        export.where((F.col("case_id") >= first) & (F.col("case_id") < last)).write.mode("append").parquet(landing)
        start_rate_alarm(spark, scratch_dir, landing, out, checkpoint).awaitTermination()
    got = {(r.option_id, r.phase): tuple(r)[2:] for r in read_phases(spark, out).collect()}
    want = {}
    for option in (1, 2):
        own = [(begin + dt.timedelta(days=c), yes) for o, c, yes in people if o == option]
        for p in phases(own, 200, 9.0):
            want[option, p["phase"]] = (p["n_people"], p["base_rate"], p["alarm_at"], p["direction"])
    assert got == want
    assert [k for k, p in got.items() if p[3] == "up"] == [(1, 1)]
    assert 400 < got[1, 1][0] < 460 and (2, 2) not in got


def test_sums_by_hand():
    people = [(0, True), (1, False)] + [(k, True) for k in range(2, 40)]
    first, *_ = phases(people, 2, 2.0)
    # A base rate of (1 + 1) / 4 adds ln(4/3) = 0.288 with each person: the seventh passes 2.
    assert (first["n_people"], first["base_rate"], first["alarm_at"], first["direction"]) == (9, 0.5, 8, "up")
    quiet, = phases([(0, True)], 2, 2.0)
    assert (quiet["n_people"], quiet["base_rate"], quiet["direction"]) == (1, None, None)
