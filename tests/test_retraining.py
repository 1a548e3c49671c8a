"""Stored forests fitted again, their past forecasts, and the two feeds held against each other."""

import datetime as dt
import math

import numpy as np
import pytest

from barflow import jobs
from barflow.functions.trees import forest_from_nodes, rollout
from barflow.operators import cleaning, forecasting, reconciling
from barflow.schemas import DAILY_BARS, FOREST_NODES, NODE_COLUMNS, WEEKLY_BARS
from tests.helpers import assert_same_rows, sql_frame

TS = dt.datetime(2024, 6, 1)
DAY = dt.timedelta(days=1)


def _bars(spark, closes, symbol="A", fetched=TS, first=0):
    rows = [(symbol, dt.date(2024, 1, 1) + DAY * (first + i), c, c, c, c, 1.0, 1.0, "1%", 1, fetched, i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, DAILY_BARS)


def _leaf(model, symbol, look_back, trained_at, value=0.5):
    return model, symbol, look_back, trained_at, 0, 0, None, None, None, None, value


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_past_forecasts_match_one_rollout_a_day(spark, request, which):
    base = request.getfixturevalue(which)
    series = jobs.clean_bars(spark, base).select("symbol", "seq", "close").toPandas().sort_values("seq").groupby("symbol")["close"]
    nodes = spark.read.schema(FOREST_NODES).parquet(f"{base}/forest_nodes.parquet").toPandas()
    errors = {}
    for (model, symbol, look_back), own in nodes.groupby(["model_id", "symbol", "look_back"]):
        if symbol not in series.groups:
            continue
        x = series.get_group(symbol).to_numpy()
        low, span = x.min(), (x.max() - x.min()) or 1.0
        samples, forest = len(x) - look_back, forest_from_nodes(own[list(NODE_COLUMNS)])
        for t in range(look_back + max(samples, 0) * 4 // 5, len(x)):
            reach = [h for h in (1, 7, 30) if t + h < len(x)]
            if reach and t % 5 == 0:  # every fifth day keeps this loop short
                path = rollout(forest, (x[t - look_back:t] - low) / span, max(reach)) * span + low
                errors.update({(model, h, t): (path[h - 1], x[t], x[t + h]) for h in reach if not math.isnan(path[h - 1])})
    steps = {"tomorrow": 1, "week": 7, "month": 30}
    past = jobs.forecasting.past_forecasts(jobs._nodes(spark, base), jobs._series(spark, base))
    number = {(r.symbol, r.date): r.seq - 1 for r in jobs.clean_bars(spark, base).collect()}
    got = {(r.model_id, steps[r.horizon], number[r.symbol, r.date]): (r.forecast, r.current, r.actual) for r in past.collect() if r.horizon in steps}
    assert {k for k in got if k[2] % 5 == 0} == set(errors)
    assert np.allclose([got[k] for k in errors], list(errors.values())) if errors else True


def test_backtests_and_intervals_from_given_errors(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, "A", "week", day + DAY * i, 10.0 + i, 9.0, 10.0 if i else 8.0) for i in range(10)] + [(1, "A", "year", day, 1.0, 2.0, 3.0)]
    past = spark.createDataFrame(rows, forecasting.PAST_FORECASTS)
    assert_same_rows(forecasting.backtest_horizons(past), [(1, "A", "week", 10, (2 + sum(range(1, 10))) / 10, 1.0, 9), (1, "A", "year", 1, 2.0, 1.0, 0)])
    prices = spark.createDataFrame([(1, "A", 9.0, 1.0, 20.0, None, 4.0)], "model_id long, symbol string, current_price double, p1 double, p7 double, p30 double, p365 double")
    # Ten errors: 1 to 9 and another 2; the tenth smallest is the first that is large enough for 0.9 * 11.
    assert_same_rows(forecasting.forecast_intervals(prices, past), [
        (1, "A", "tomorrow", 0, 1.0, None, None, None), (1, "A", "week", 10, 20.0, 9.0, 11.0, 29.0), (1, "A", "month", 0, None, None, None, None),
        (1, "A", "year", 1, 4.0, None, None, None)], key=[2])


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_feeds_match_a_listing_of_days(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.reconcile_feeds(spark, base), sql_frame(base, reconciling.RECONCILE_FEEDS_SQL), key=[0, 1])


def test_weeks_with_several_weekly_bars(spark):
    """Monday 1 January: daily bars on Monday, Tuesday and Friday, weekly ones on Tuesday, Thursday and the Monday after."""
    date = lambda n: dt.date(2024, 1, n)
    daily = _bars(spark, [1.0, 3.0, None, None, 2.0]).unionByName(_bars(spark, [5.0], first=14))
    weekly = spark.createDataFrame([("A", date(n), o, c, h, low, v, 1, TS, n) for n, o, c, h, low, v in
                                    [(2, 1.0, 3.0, 3.0, 1.0, 2.0), (4, 1.0, 3.0, 3.0, 1.0, 9.0), (8, 1.0, 1.0, 1.0, 1.0, 1.0)]], WEEKLY_BARS)
    assert_same_rows(reconciling.reconcile_feeds(weekly, daily), [
        ("A", date(2), 1.0, 3.0, 3.0, 1.0, 2.0, 2, 1.0, 3.0, 3.0, 1.0, 2.0, "agrees"),
        ("A", date(4), 1.0, 3.0, 3.0, 1.0, 9.0, 2, 1.0, 3.0, 3.0, 1.0, 2.0, "differs"),
        ("A", date(8), 1.0, 1.0, 1.0, 1.0, 1.0, 0, None, None, None, None, None, "no_daily"),
        ("A", date(15), None, None, None, None, None, 1, 5.0, 5.0, 5.0, 5.0, 1.0, "no_weekly")], key=[0, 1])
    assert reconciling.reconcile_feeds(weekly.limit(0), daily.limit(0)).count() == 0
