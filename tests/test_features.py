"""Scaler, samples, split, seed windows and the two-source merge."""

import datetime as dt

import pytest

from barflow import jobs
from barflow.operators import features, merging
from barflow.operators.cleaning import clean_bars
from barflow.schemas import DAILY_BARS, WEEKLY_BARS
from tests.helpers import assert_same_rows, sql_frame

D = dt.date


def _series(spark, closes, start=D(2024, 1, 1)):
    rows = [("000001", start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 1.0, 1.0, "1%", 1,
             dt.datetime(2024, 6, 1), i) for i, c in enumerate(closes)]
    return clean_bars(spark.createDataFrame(rows, DAILY_BARS))


def test_samples_split_and_seed_of_worked_example(spark):
    s = _series(spark, [10, 20, 30, 40, 50, 30, 20])
    scaled = features.with_scaled(s)
    samples = features.with_split(features.lookback_samples(scaled, 2)).orderBy("sample_no").collect()
    assert [(r.sample_no, list(r.features), r.label, r.split) for r in samples] == [
        (1, [0.0, 0.25], 0.5, "train"), (2, [0.25, 0.5], 0.75, "train"), (3, [0.5, 0.75], 1.0, "train"),
        (4, [0.75, 1.0], 0.5, "train"), (5, [1.0, 0.5], 0.25, "test")]
    seed = features.seed_window(scaled, 2).first()
    assert (seed.first_seq, seed.last_seq, list(seed.features)) == (5, 6, [1.0, 0.5])
    latest = features.seed_window(scaled, 2, "latest").first()
    assert list(latest.features) == [0.5, 0.25]
    cal = {r.step: r.date for r in features.forecast_calendar(features.latest_bar(s), 365).collect()}
    assert (cal[1], cal[7], cal[30], cal[365]) == (D(2024, 1, 8), D(2024, 1, 14), D(2024, 2, 6), D(2025, 1, 6))


def test_constant_series_scales_to_zero(spark):
    rows = features.scale_close(_series(spark, [5.0] * 4)).collect()
    assert all(r.scaled == 0.0 for r in rows)


def test_single_sample_is_held_out(spark):
    s = features.with_scaled(_series(spark, [1, 2, 3]))
    split = features.chronological_split(features.lookback_samples(s, 2)).collect()
    assert [(r.m, r.split) for r in split] == [(1, "test")]


def test_tail_dates_rejects_zero(spark):
    with pytest.raises(ValueError):
        features.tail_dates(_series(spark, [1, 2]), 0)


@pytest.mark.parametrize("job,sql,key", [
    (jobs.close_range, features.CLOSE_RANGE_SQL, [0]),
    (jobs.latest_bar, features.LATEST_BAR_SQL, [0]),
    (jobs.tail_dates, features.TAIL_DATES_SQL, [0, 1]),
    (jobs.scale_close, features.SCALE_CLOSE_SQL, [0, 1]),
    (jobs.lookback_samples, features.LOOKBACK_SAMPLES_SQL, [0, 1]),
    (jobs.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL, [0, 1]),
    (jobs.seed_window, features.SEED_WINDOW_SQL, [0]),
    (jobs.forecast_calendar, features.FORECAST_CALENDAR_SQL, [0, 1]),
    (jobs.union_sources, merging.UNION_SOURCES_SQL, None),
    (jobs.first_bar_per_date, merging.FIRST_BAR_PER_DATE_SQL, [0, 1]),
    (jobs.merge_sources, merging.MERGE_SOURCES_SQL, [0, 1]),
], ids=lambda v: getattr(v, "__name__", None))
def test_feature_queries_match_sql(spark, odd_dir, job, sql, key):
    assert_same_rows(job(spark, odd_dir), sql_frame(odd_dir, sql), key=key)


def _daily(symbol, date, close, pos, fetch=1):
    return (symbol, date, 1.0, close, 1.0, 1.0, 1.0, 1.0, "1%", fetch, dt.datetime(2024, 2, 1), pos)


def _weekly(symbol, date, close, pos, fetch=9):
    return (symbol, date, 1.0, close, 1.0, 1.0, 1.0, fetch, dt.datetime(2024, 3, 1), pos)


def test_merge_daily_wins_and_single_source_passes_through(spark):
    daily = spark.createDataFrame([
        _daily("A", D(2024, 1, 3), 11.0, 0), _daily("A", D(2024, 1, 2), 10.0, 1), _daily("A", D(2024, 1, 2), 10.0, 2),
        _daily("A", D(2024, 1, 3), 11.5, 3), _daily("A", D(2024, 1, 4), None, 4),
        _daily("B", D(2024, 1, 1), 1.0, 0), _daily("B", D(2024, 1, 1), 1.0, 0)], DAILY_BARS)
    weekly = spark.createDataFrame([_weekly("A", D(2024, 1, 4), 12.0, 1), _weekly("A", D(2024, 1, 5), 13.0, 2)],
                                   WEEKLY_BARS)
    out = merging.merge_sources(daily, weekly).orderBy("symbol", "seq").collect()
    a = [(r.seq, r.date, r.close, r.src_rank) for r in out if r.symbol == "A"]
    assert a == [(1, D(2024, 1, 2), 10.0, 1), (2, D(2024, 1, 3), 11.0, 1), (3, D(2024, 1, 4), None, 1),
                 (4, D(2024, 1, 5), 13.0, 2)]
    assert [r.seq for r in out if r.symbol == "B"] == [1, 2]
