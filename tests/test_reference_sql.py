"""Each job equals its reference SQL (run by DuckDB) on the small and the odd tables."""

import pytest
from tests.helpers import assert_same_rows, duck


def test_daily_reports_late_cut_matches_sql(spark, tiny_dir):
    from riskscope.plans import groups
    assert_same_rows(groups.daily_reports_late_cut(spark, tiny_dir), duck(tiny_dir),
                     groups.DAILY_REPORTS_LATE_CUT_SQL)


def test_late_reports_match_sql(spark, tiny_dir, odd_dir):
    from riskscope.plans import groups
    for source in (tiny_dir, odd_dir):
        assert_same_rows(groups.late_reports(spark, source), duck(source), groups.LATE_REPORTS_SQL)
