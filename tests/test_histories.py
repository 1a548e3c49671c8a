"""Versions of bars, adjusted prices and market days."""

import datetime as dt
import json
import math

import pytest

from barflow import jobs
from barflow.operators import histories
from barflow.schemas import DAILY_BARS
from tests.helpers import assert_same_rows, sql_frame

DAY, TS = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_versions_and_market_days_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.bar_versions(spark, base), sql_frame(base, histories.BAR_VERSIONS_SQL), key=[0, 1, 2])
    assert_same_rows(jobs.market_days(spark, base), sql_frame(base, histories.MARKET_DAYS_SQL), key=[0])


def test_values_that_return_form_a_new_version(spark):
    at = lambda h: TS + dt.timedelta(hours=h)
    rows = [("A", DAY, c, c, c, c, 1.0, 1.0, "1%", f, at(h), 0) for h, f, c in
            [(0, 1, 5.0), (1, 2, 5.0), (2, 3, 6.0), (2, 4, 7.0), (3, 5, None), (4, 6, 5.0), (4, 6, 5.0)]]
    got = histories.bar_versions(spark.createDataFrame(rows, DAILY_BARS)).select("valid_from", "valid_to", "close")
    assert_same_rows(got, [(at(0), at(2), 5.0), (at(2), at(4), 7.0), (at(4), None, 5.0)])
