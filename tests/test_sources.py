"""CSV round trip of the export, approximate profiles against exact counts, vectors."""

import os

import duckdb
from pyspark.sql import functions as F

from riskscope.operators.encoding import category_index, feature_slots, feature_vectors
from riskscope.operators.history import usable_history
from riskscope.plans import history as history_jobs
from riskscope.sources.csv import (CORRUPT_COLUMN, count_unparsed_lines, read_history_csv,
                                   write_history_csv)
from riskscope.sources.tables import read_table


def test_history_csv_round_trip(spark, tiny_dir, scratch_dir):
    raw = read_table(spark, tiny_dir, "outcome_history")
    path = os.path.join(scratch_dir, "csv")
    write_history_csv(raw, path)
    back = read_history_csv(spark, path)
    assert count_unparsed_lines(back) == 0
    empty_as_null = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                 if t == "string" else F.col(c) for c, t in raw.dtypes])
    got = back.drop(CORRUPT_COLUMN)
    assert got.dtypes == raw.dtypes
    assert got.exceptAll(empty_as_null).count() == 0
    assert empty_as_null.exceptAll(got).count() == 0


def test_history_csv_comes_in_files_of_few_rows(spark, scratch_dir):
    schema = "option_id int, reoffended string"
    rows = spark.createDataFrame([(i, "Ja\nNee") for i in range(25)], schema).coalesce(1)
    path = os.path.join(scratch_dir, "csv-parts")
    write_history_csv(rows, path, rows_per_file=10)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3
    assert sorted(r.option_id for r in read_history_csv(spark, path).collect()) == list(range(25))


def test_history_csv_by_header_name_and_bad_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv2")
    os.makedirs(path)
    # Made-up export lines for the test; the columns are in a different order than usual.
    names = ["reoffended", "option_id", "parent_intervention_id", "subject_id", "gender",
             "birth_date", "marital_status_id", "residence_id", "case_id", "classification",
             "theme_id", "score_parent_id", "score", "problem_option_id", "goal_reached"]
    lines = [",".join(names),
             "Ja,7,1,10,M,1980-01-02 00:00:00,1,5,100,theft,2,100,3,,1",
             "Nee,not-a-number,1,11,F,1981-03-04,2,5,101,fraud,2,101,4,1,0"]
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_history_csv(spark, path)
    assert count_unparsed_lines(rows) == 1
    first = rows.where(F.col(CORRUPT_COLUMN).isNull()).first()
    assert (first.option_id, first.reoffended, first.problem_option_id) == (7, "Ja", None)


def test_approximate_profiles_within_bounds(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT option_id, count(DISTINCT subject_id) FROM '{sf}/outcome_history.parquet' "
        "GROUP BY 1").fetchall())
    for r in history_jobs.approx_subjects_per_option(spark, sf).collect():
        assert abs(r.approx_subjects - exact[r.option_id]) <= 0.05 * exact[r.option_id]
    for r in history_jobs.approx_category_cardinality(spark, sf).collect():
        n = con.execute(f"SELECT count(DISTINCT {r.column_name}) "
                        f"FROM '{sf}/outcome_history.parquet'").fetchall()[0][0]
        assert abs(r.approx_distinct - n) <= 0.05 * n


def test_age_quantiles_rank_bounds(spark, tiny_dir):
    from riskscope.functions.dates import age_in_years
    rows = usable_history(read_table(spark, tiny_dir, "outcome_history")).withColumn(
        "age", age_in_years("birth_date", "2025-02-28"))
    ages = {}
    for r in rows.select("option_id", "age").collect():
        ages.setdefault(r.option_id, []).append(r.age)
    for r in history_jobs.age_quantiles_by_option(spark, tiny_dir).collect():
        xs = sorted(ages[r.option_id])
        assert r.n_rows == len(xs) and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target, slack = q * len(xs), 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack


def test_feature_vectors_match_slot_table(spark, tiny_dir):
    history = usable_history(read_table(spark, tiny_dir, "outcome_history"))
    slots = {(r.column_name, r.value): r.slot
             for r in feature_slots(category_index(history)).collect()}
    vectors = feature_vectors(history, "2025-02-28").collect()
    assert len(vectors) == history.count()
    width = max(slots.values()) + 1
    for v in vectors[:300]:
        assert list(v.slots) == sorted(v.slots) and len(v.slots) == len(v.vals)
        assert sum(1 for s in v.slots if s < width - 2) == 8
        assert all(x != 0 for x in v.vals)
        assert v.slots[0] == slots[("option_id", str(v.option_id))]


def test_csv_keeps_line_breaks_and_quotes(spark, scratch_dir):
    from pyspark.sql import functions as F

    from riskscope.schema import OUTCOME_HISTORY
    from riskscope.sources.csv import CORRUPT_COLUMN, read_history_csv, write_history_csv
    texts = ["two\nlines", 'a "quoted", text', " spaced "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "option_id int, t string")
    full = rows.select(*[
        F.col("option_id") if f.name == "option_id" else F.col("t").alias(f.name)
        if f.name == "classification" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in OUTCOME_HISTORY.fields])
    write_history_csv(full, scratch_dir)
    back = read_history_csv(spark, scratch_dir)
    got = {r.option_id: (r.classification, r[CORRUPT_COLUMN]) for r in back.collect()}
    assert got == {i: (t, None) for i, t in enumerate(texts)}
