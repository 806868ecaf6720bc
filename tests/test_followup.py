"""Scores known at a report, and the time to the next one, against SQL and by hand."""

import datetime as dt

import pytest

from riskscope.operators.as_of import greatest_known
from riskscope.plans import followup
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [(followup.known_scores_at_report, followup.KNOWN_SCORES_AT_REPORT_SQL),
                                      (followup.time_to_next_report, followup.TIME_TO_NEXT_REPORT_SQL)])
def test_jobs_match_sql(spark, tiny_dir, odd_dir, job, sql):
    for folder in (tiny_dir, odd_dir):
        rows = job(spark, folder)
        assert rows.limit(1).count() == 1
        assert_same_rows(rows, duck(folder), sql)


def test_greatest_known_carries_values_over_months(spark):
    def at(month, day):
        return dt.datetime(2024, month, day)
    values = spark.createDataFrame([(1, at(1, 5), 7), (1, at(1, 9), 3), (1, at(4, 1), 8), (2, at(6, 1), 1)],
                                   "k int, at timestamp_ntz, value int")
    asked = spark.createDataFrame(
        [(1, at(1, 4), "early"), (1, at(1, 5), "same time"), (1, at(1, 10), "later"), (1, at(3, 1), "empty month"),
         (1, at(4, 1), "new"), (2, at(5, 31), "early"), (3, at(5, 1), "no such key"), (1, at(1, 5), "same time")],
        "k int, at timestamp_ntz, name string")
    found = greatest_known(asked, values, ["k"]).select("name", "known").collect()
    assert sorted(map(tuple, found)) == [("empty month", 7), ("later", 7), ("new", 8), ("same time", 7), ("same time", 7)]
