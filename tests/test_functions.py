"""Scalar expressions: birth-date parsing, age, labels and validators on rows built here."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscope.functions.dates import age_in_years, parse_birth_text
from riskscope.functions.labels import normalise_label
from riskscope.functions.validate import all_meet_minimum, meets_minimum
from riskscope.plans.quality import validate_column, validate_columns


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("r")).first().r


@pytest.mark.parametrize("born,as_of,age", [
    (dt.date(1990, 6, 15), dt.date(2025, 6, 14), 34),
    (dt.date(1990, 6, 15), dt.date(2025, 6, 15), 35),
    (dt.date(1996, 2, 29), dt.date(2023, 2, 28), 26),
    (dt.date(1996, 2, 29), dt.date(2023, 3, 1), 27),
    (dt.date(1996, 2, 29), dt.date(2024, 2, 29), 28),
    (dt.date(2025, 6, 1), dt.date(2025, 1, 1), -1),
    (None, dt.date(2025, 1, 1), None),
])
def test_age_in_completed_years(spark, born, as_of, age):
    assert one(spark, age_in_years("v", as_of), born, "date") == age


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31)),
       st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2030, 12, 31)))
def test_age_matches_python_rule(spark, born, as_of):
    expected = as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day))
    assert one(spark, age_in_years("v", as_of), born, "date") == expected


@pytest.mark.parametrize("text,expected", [
    ("1990-01-02 03:04:05", dt.date(1990, 1, 2)),
    ("1990-01-02", dt.date(1990, 1, 2)),
    ("  1990-01-02 ", dt.date(1990, 1, 2)),
    ("1996-02-29 00:00:00", dt.date(1996, 2, 29)),
    ("2021-02-29", None),
    ("2021-02-30 00:00:00", None),
    ("00-00-0000", None),
    ("31/12/1985", None),
    ("", None),
    ("NULL", None),
    ("bad", None),
    (None, None),
])
def test_parse_birth_text(spark, text, expected):
    assert one(spark, parse_birth_text("v"), text, "string") == expected


@pytest.mark.parametrize("text,expected", [
    ("Ja", "Ja"), ("JA", "Ja"), ("Ja ", "Ja"), (" Nee", "Nee"), ("nee", "Nee"), ("NEE", "Nee"),
    ("onbekend", None), ("", None), (None, None),
])
def test_normalise_label(spark, text, expected):
    assert one(spark, normalise_label("v"), text, "string") == expected


def test_validate_text_and_numbers(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 1), (2, "", 0.5, 0), (3, " ", float("nan"), None),
                                (4, None, None, 5)],
                               "id long, t string, d double, i int")
    ok = lambda col, kind, n: [r.ok for r in validate_column(df, col, kind, n).orderBy("row_id").collect()]
    assert ok("t", "text", 1) == [True, False, True, False]
    assert ok("d", "decimal", 1) == [True, False, False, False]
    assert ok("i", "integer", 1) == [True, False, False, True]
    # An integer column is not a decimal column, and text is not a number.
    assert ok("i", "decimal", 0) == [False] * 4
    assert ok("t", "integer", 0) == [False] * 4


def test_validate_lists(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", ""]), (3, []), (4, None)],
                               "id long, xs array<string>")
    got = [r.ok for r in validate_column(df, "xs", "list", 1).orderBy("row_id").collect()]
    assert got == [True, True, False, False]
    verdict = validate_columns(df, ["xs"], "list", 0).first()
    # An empty list fails the several-values check even with minimum 0; NULL fails too.
    assert (verdict.all_pass, verdict.n_failing_rows) == (False, 2)


def test_validate_all_on_empty_table_passes(spark):
    df = spark.createDataFrame([], "id long, a int, b int")
    verdict = validate_columns(df, ["a", "b"], "integer", 1).first()
    assert (verdict.all_pass, verdict.n_failing_rows) == (True, 0)


def test_validate_rejects_bad_arguments(spark):
    df = spark.createDataFrame([(1, "a")], "id long, t string")
    with pytest.raises(ValueError):
        meets_minimum(df, "t", "text", -1)
    with pytest.raises(ValueError):
        meets_minimum(df, "t", "map", 1)
    with pytest.raises(ValueError):
        all_meet_minimum(df, [], "text", 1)
    assert df.select(meets_minimum(df, "t", "text", 0).alias("x")).first().x is True


def test_white_space_of_any_kind_is_ignored(spark):
    from riskscope.functions.dates import parse_birth_text
    from riskscope.functions.labels import normalise_label
    row = spark.createDataFrame([("\t1990-02-03\n", "\tJa\r\n")], "b string, l string").select(
        parse_birth_text("b").cast("string").alias("b"), normalise_label("l").alias("l")).first()
    assert tuple(row) == ("1990-02-03", "Ja")
