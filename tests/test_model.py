"""Forest scoring: an exact one-split check, invariants, JSON form, saved model, writers."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from riskscope.operators.forest import (ForestParams, OutcomeModel, fit_encoder, fit_one_hot,
                                        fit_outcome_model)
from riskscope.operators.profiles import cohort_frame
from riskscope.plans import scoring
from riskscope.plans.cohorts import latest_scorable_subject
from riskscope.sources.tables import load_sources

FAST = ForestParams(num_trees=10, seed=7)


def model_rows(spark, rows):
    schema = ("option_id int, subject_id long, gender string, birth_date date, "
              "marital_status_id int, residence_id int, case_id long, classification string, "
              "theme_id int, score_parent_id long, score int, goal_reached int, "
              "reoffended string, age int, is_candidate boolean")
    return spark.createDataFrame(rows, schema)


def test_single_split_tree_equals_group_rates(spark):
    # Only goal_reached separates the labels: 8 of 10 'Ja' without the goal, 1 of 10 with it.
    rows = []
    for i in range(20):
        goal = i % 2
        rank = i // 2
        label = ("Ja" if rank < 8 else "Nee") if goal == 0 else ("Ja" if rank < 1 else "Nee")
        rows.append((1, i, "M", dt.date(1990, 1, 1), 1, 1, 100 + i, "x", 1, 100 + i, 3, goal,
                     label, 35, False))
    table = model_rows(spark, rows)
    params = ForestParams(num_trees=1, max_depth=1,
                          extra={"bootstrap": False, "featureSubsetStrategy": "all"},
                          categorical=("option_id", "gender", "score"))
    model = fit_outcome_model(table, table, params)
    got = {r.goal_reached: r.p for r in model.score(table).groupBy("goal_reached")
           .agg(F.avg("p_reoffend").alias("p")).collect()}
    assert got[0] == pytest.approx(0.8)
    assert got[1] == pytest.approx(0.1)


def test_cohort_scoring_invariants(spark, tiny_dir):
    tables = load_sources(spark, tiny_dir)
    who = latest_scorable_subject(tables)
    run = scoring.score_cohort(tables, who, "2025-02-28", FAST)
    pred = run.predictions.collect()
    subject = who.first().subject_id
    assert pred and all(r.subject_id == subject for r in pred)
    assert all(0.0 <= r.p_reoffend <= 1.0 for r in pred)
    assert all(r.predicted_label == ("Ja" if r.p_reoffend > 0.5 else "Nee") for r in pred)
    cand = [r for r in pred if r.is_candidate]
    assert cand and all(r.goal_reached == 1 for r in cand)
    counts = run.counts.first()
    assert counts.score_rows == len(pred)
    assert counts.train_rows + counts.score_rows == counts.total_rows
    assert forest_trees(run.model) == FAST.num_trees


def nullsafe_sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def forest_trees(model: OutcomeModel) -> int:
    return model.forest.getNumTrees


def test_unknown_subject_gives_no_rows(spark, tiny_dir):
    tables = load_sources(spark, tiny_dir)
    run = scoring.score_cohort(tables, cohort_frame(spark, [987654321]), "2025-02-28", FAST)
    assert run.predictions.count() == 0


def test_json_objects(spark, tiny_dir):
    tables = load_sources(spark, tiny_dir)
    run = scoring.score_cohort(tables, latest_scorable_subject(tables), "2025-02-28", FAST)
    objs = [json.loads(r.json) for r in scoring.probability_json(run.scored).collect()]
    assert objs
    for o in objs:
        assert set(o) == {"option_id", "probability", "prediction"}
        assert o["probability"]["type"] == 1
        p_no, p_yes = o["probability"]["values"]
        assert p_no + p_yes == pytest.approx(1.0)
        assert o["prediction"] in (0.0, 1.0)
        assert o["prediction"] == (1.0 if p_yes > p_no else 0.0)


def test_forest_laws_on_full_forest(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = scoring.forest_scores(spark, sf01)
    by_goal = {r.goal_reached: r.p for r in scores.groupBy("goal_reached")
               .agg(F.avg("p_reoffend").alias("p")).collect()}
    assert by_goal[1] < by_goal[0]
    by_option = scores.groupBy("option_id").agg(F.avg("p_reoffend").alias("p"),
                                                F.count(F.lit(1)).alias("n"))
    rows = sorted((r.option_id, r.p) for r in by_option.where("n >= 200").collect())
    low = sum(p for _, p in rows[:5]) / 5
    high = sum(p for _, p in rows[-5:]) / 5
    assert high > low


def test_cohort_writer_resumes_without_repeats(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "scores")
    tables = load_sources(spark, tiny_dir)
    from riskscope.operators.profiles import subjects_with_candidates
    scorable = subjects_with_candidates(tables.subjects, tables.reports, tables.cases,
                                        tables.area_scores, tables.intervention_options)
    ids = sorted(r.subject_id for r in scorable.collect())[:3]
    assert len(ids) == 3
    cohort = cohort_frame(spark, ids)
    # A first run that stopped after part of the cohort, then the full rerun.
    scoring.write_cohort_scores(spark, tiny_dir, out, "r1", cohort_frame(spark, ids[:1]),
                                params=FAST)
    scoring.write_cohort_scores(spark, tiny_dir, out, "r1", cohort, params=FAST)
    scoring.write_cohort_scores(spark, tiny_dir, out, "r1", cohort, params=FAST)
    written = spark.read.parquet(out).where("run_id = 'r1'")
    full = scoring.score_cohort(tables, cohort, "2025-02-28", FAST).predictions
    per_subject = {r.subject_id: r.n for r in full.groupBy("subject_id").count()
                   .withColumnRenamed("count", "n").collect()}
    got = {r.subject_id: r.n for r in written.groupBy("subject_id").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == per_subject
    files = written.select("subject_id", "_metadata.file_path").groupBy("subject_id").agg(
        F.countDistinct("file_path").alias("n"))
    assert {r.n for r in files.collect()} == {1}


def test_stopped_run_goes_on_with_its_forest(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "scores")
    scores = scoring.cohort_suggest_interventions(spark, tiny_dir, params=FAST, output_dir=out,
                                                  run_id="r")
    before = nullsafe_sorted(scores.collect())
    # The stopped run: another table with the run's folder and the rows of some subjects only.
    part = os.path.join(scratch_dir, "part")
    shutil.copytree(os.path.join(out, "_runs"), os.path.join(part, "_runs"))
    (scoring.written_scores(spark, out, "r").where("subject_id % 2 = 0")
     .write.mode("append").partitionBy("run_id").parquet(part))
    again = scoring.cohort_suggest_interventions(
        spark, tiny_dir, params=ForestParams(num_trees=1), output_dir=part, run_id="r")
    assert before and nullsafe_sorted(again.collect()) == before
    counts = spark.read.parquet(os.path.join(scoring.run_folder(out, "r"), "counts")).first()
    assert counts.score_rows == len(before)
    assert counts.total_rows == counts.train_rows + counts.score_rows


def test_unreadable_scores_are_not_taken_for_none(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "broken.parquet"), "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        scoring.written_scores(spark, scratch_dir, "r")


def test_every_subject_writer(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "each")
    tables = load_sources(spark, tiny_dir)
    who = latest_scorable_subject(tables)
    two = who.unionByName(cohort_frame(spark, [who.first().subject_id + 100000]))
    n = scoring.write_every_subject_scores(spark, tiny_dir, out, "e1", two, params=FAST)
    assert n == 2
    again = scoring.write_every_subject_scores(spark, tiny_dir, out, "e1", two, params=FAST)
    written = spark.read.parquet(out)
    assert again == 1  # the unknown id wrote no rows, so it is still pending
    single = scoring.score_cohort(tables, who, "2025-02-28", FAST).predictions.count()
    assert written.count() == single


def test_one_hot_layout_matches_slot_table(spark, tiny_dir):
    from riskscope.operators.encoding import category_index, feature_slots
    from riskscope.operators.history import usable_history
    from riskscope.plans.scoring import history_model_rows
    history = usable_history(load_sources(spark, tiny_dir).outcome_history)
    rows = history_model_rows(history, "2025-02-28")
    encoded = fit_one_hot(rows).transform(rows)
    width = feature_slots(category_index(history)).count()
    assert encoded.first().features.size == width
    assert encoded.count() == rows.count()


def planted_residence_effect(spark, n_residences):
    """Made-up model rows in which the residence alone decides the outcome."""
    n = F.col("id")
    same = {c: F.lit(1) for c in ("option_id", "marital_status_id", "theme_id", "score_parent_id",
                                  "score", "goal_reached", "age")}
    residence = F.pmod(F.xxhash64(n), F.lit(n_residences))
    return spark.range(12_000).select(
        (n % 3_000).alias("subject_id"), residence.cast("int").alias("residence_id"),
        F.lit("M").alias("gender"), F.lit("theft").alias("classification"),
        *[v.alias(k) for k, v in same.items()],
        F.when(F.xxhash64(residence) % 2 == 0, "Ja").otherwise("Nee").alias("reoffended"))


def test_held_out_labels_do_not_reach_training(spark):
    rows = planted_residence_effect(spark, 10)
    held_out = F.col("subject_id") % 5 == 0
    swapped = rows.withColumn("reoffended", F.when(
        held_out & (F.col("reoffended") == "Ja"), "Nee").when(held_out, "Ja")
        .otherwise(F.col("reoffended")))
    risks = [fit_encoder(r, r.where(~held_out), ForestParams()).risks.orderBy(
        "column_name", "value", "fold").collect() for r in (rows, swapped)]
    assert risks[0] == risks[1]


def test_json_rows_match_to_json(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    from riskscope.sources.json import json_rows
    schema = T.StructType([T.StructField("option_id", T.IntegerType()),
                           T.StructField("probability", VectorUDT()),
                           T.StructField("prediction", T.DoubleType())])
    df = spark.createDataFrame([(3, Vectors.dense([0.25, 0.75]), 1.0)], schema)
    assert json_rows(df).first().json == df.toJSON().first()


def test_history_load_writes_every_row_once(spark, tiny_dir, scratch_dir):
    from riskscope.operators.history import write_history_load
    raw = load_sources(spark, tiny_dir).outcome_history
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quar")
    write_history_load(raw, clean, quarantine)
    n_clean = spark.read.parquet(clean).count()
    reasons = {r.reason: r.n for r in spark.read.parquet(quarantine).groupBy("reason")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert n_clean + sum(reasons.values()) == raw.count()
    assert set(reasons) <= {"bad_label", "bad_birth_date", "null_feature"}
