"""Cleaning: examples and agreement with the reference SQL on landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import cleaning
from barflow.schemas import DAILY_BARS
from tests.helpers import assert_same_rows, sql_frame

D = dt.date


def _bar(symbol, date, close, src_pos, turnover="1.00%", fetch_id=1):
    return (symbol, date, 10.0, close, 9.0, 12.0, 100.0, 1000.0, turnover, fetch_id,
            dt.datetime(2024, 2, 1), src_pos)


def test_clean_keeps_corrected_bars_and_numbers_by_date(spark):
    rows = [
        _bar("000001", D(2024, 1, 3), 11.0, 0),   # a
        _bar("000001", D(2024, 1, 2), 10.0, 1),   # b
        _bar("000001", D(2024, 1, 2), 10.0, 1),   # c repeats b
        _bar("000001", D(2024, 1, 3), 11.5, 2),   # d: a corrected bar of a's date
        _bar("000001", D(2024, 1, 4), None, 3),   # e: incomplete
        _bar("000001", D(2024, 1, 5), float("nan"), 4),
        _bar("000002", D(2024, 1, 5), 7.0, 0, turnover=" 1.00% "),
        _bar("000002", D(2024, 1, 5), 7.0, 1, turnover="1.00%"),
    ]
    out = cleaning.clean_bars(spark.createDataFrame(rows, DAILY_BARS))
    got = [(r.symbol, r.seq, r.date, r.close, r.turnover) for r in out.orderBy("symbol", "seq").collect()]
    assert got == [
        ("000001", 1, D(2024, 1, 2), 10.0, "1.00%"),
        ("000001", 2, D(2024, 1, 3), 11.0, "1.00%"),
        ("000001", 3, D(2024, 1, 3), 11.5, "1.00%"),
        ("000002", 1, D(2024, 1, 5), 7.0, " 1.00% "),
        ("000002", 2, D(2024, 1, 5), 7.0, "1.00%"),
    ]


def test_clean_is_idempotent(spark, odd_dir):
    once = jobs.clean_bars(spark, odd_dir)
    again = cleaning.clean_bars(once.withColumn("fetch_id", F.lit(0).cast("bigint"))
                                .withColumn("fetched_at", F.current_timestamp())
                                .withColumn("src_pos", F.lit(0)))
    assert_same_rows(again, once, key=[0, 1])


def test_drop_incomplete_keeps_infinity_and_text(spark):
    rows = [_bar("1", D(2024, 1, 1), float("inf"), 0, turnover="-"),
            _bar("1", D(2024, 1, 2), 1.0, 1, turnover=""),
            _bar("1", D(2024, 1, 3), 1.0, 2, turnover=None)]
    out = cleaning.drop_incomplete(spark.createDataFrame(rows, DAILY_BARS))
    assert sorted(r.src_pos for r in out.collect()) == [0, 1]


def test_history_range_cuts_before_cleaning(spark, mid_dir):
    out = jobs.history_range(spark, mid_dir, start=D(2020, 1, 1), as_of=D(2020, 12, 31), symbols=["000001"])
    sql = cleaning.clean_bars_sql(
        "date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND symbol IN ('000001')")
    assert_same_rows(out, sql_frame(mid_dir, sql), key=[0, 1])
    assert out.agg(F.min("seq")).first()[0] == 1


@pytest.mark.parametrize("job,sql,key", [
    (jobs.clean_bars, cleaning.CLEAN_BARS_SQL, [0, 1]),
    (jobs.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL, None),
    (jobs.distinct_bars, cleaning.DISTINCT_BARS_SQL, None),
])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_cleaning_matches_sql(spark, request, job, sql, key, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql_frame(base, sql), key=key)


def test_distinct_copies_sum_to_rows(spark, odd_dir):
    out = jobs.distinct_bars(spark, odd_dir)
    assert out.agg(F.sum("copies")).first()[0] == jobs._bars(spark, odd_dir).count()
