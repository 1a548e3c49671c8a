"""Indicators: the worked example series and agreement with the reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import indicators as ind
from barflow.operators.cleaning import clean_bars
from barflow.schemas import DAILY_BARS
from tests.helpers import assert_same_rows, sql_frame

CLOSES = [10, 11, 12, 11, 13, 14, 13, 15, 16, 15, 17, 18, 17, 19, 20, 19, 21, 22, 21, 23, 20, 18]

# seq: (close, ma5, ma20, ema12, ema26, macd, signal, rsi), worked out from the formulas.
EXPECTED = {
    1: (10, None, None, 10.0, 10.0, 0.0, 0.0, None),
    2: (11, None, None, 10.153846, 10.074074, 0.079772, 0.015954, None),
    4: (11, None, None, 10.524351, 10.274755, 0.249597, 0.095512, None),
    5: (13, 11.4, None, 10.905220, 10.476625, 0.428596, 0.162128, None),
    13: (17, 16.6, None, 14.760649, 12.954950, 1.805698, 1.207683, None),
    14: (19, 17.2, None, 15.412857, 13.402732, 2.010125, 1.368171, 76.470588),
    15: (20, 18.2, None, 16.118571, 13.891418, 2.227153, 1.539967, 77.777778),
    19: (21, 20.6, None, 18.441441, 15.725963, 2.715478, 2.153090, 72.222222),
    20: (23, 21.2, 16.35, 19.142758, 16.264780, 2.877978, 2.298068, 73.684211),
    21: (20, 21.4, 16.85, 19.274641, 16.541463, 2.733178, 2.385090, 66.666667),
    22: (18, 20.8, 17.2, 19.078543, 16.649503, 2.429040, 2.393880, 57.142857),
}


def _series(spark, closes, symbol="000001"):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 1.0, 1.0,
             "1%", 1, dt.datetime(2024, 6, 1), i) for i, c in enumerate(closes)]
    return clean_bars(spark.createDataFrame(rows, DAILY_BARS))


def test_worked_example(spark):
    s = _series(spark, CLOSES)
    full = ind.technical_indicators(s).join(ind.ema(s).select("symbol", "seq", "ema12", "ema26"),
                                            ["symbol", "seq"])
    got = {r.seq: r for r in full.collect()}
    for seq, (close, ma5, ma20, e12, e26, macd, signal, rsi) in EXPECTED.items():
        r = got[seq]
        assert r.close == close
        for name, want in [("ma5", ma5), ("ma20", ma20), ("ema12", e12), ("ema26", e26),
                           ("macd", macd), ("signal", signal), ("rsi", rsi)]:
            have = getattr(r, name)
            if want is None:
                assert have is None, (seq, name, have)
            else:
                assert have == pytest.approx(want, abs=1e-6), (seq, name, have)
    zones = {r.seq: r.zone for r in ind.rsi_zones(s).collect()}
    assert zones[20] == "overbought" and zones[21] == "neutral" and zones[13] is None
    crosses = [(r.seq, r.kind) for r in ind.macd_crossovers(s).collect()]
    assert crosses == [(2, "bullish")]


@pytest.mark.parametrize("closes,value", [(list(range(1, 21)), 100.0), (list(range(20, 0, -1)), 0.0)])
def test_rsi_extremes(spark, closes, value):
    got = {r.seq: r.rsi for r in ind.rsi(_series(spark, closes)).collect()}
    assert all(got[t] == value for t in range(14, 21)) and got[13] is None


def test_constant_series(spark):
    s = _series(spark, [10.01] * 20)
    rows = ind.technical_indicators(s).collect()
    assert all(r.macd == 0.0 and r.signal == 0.0 and r.rsi is None for r in rows)
    assert ind.macd_crossovers(s).count() == 0


def test_single_row(spark):
    r = ind.technical_indicators(_series(spark, [5.0])).first()
    assert (r.ma5, r.ma20, r.rsi, r.macd, r.signal) == (None, None, None, 0.0, 0.0)


def test_symbols_are_independent(spark):
    alone = ind.technical_indicators(_series(spark, CLOSES))
    mixed = ind.technical_indicators(_series(spark, CLOSES).unionByName(_series(spark, [1, 2, 3] * 9, "600000")))
    assert_same_rows(mixed.where(F.col("symbol") == "000001"), alone, key=[0, 1])


QUERIES = [
    (jobs.technical_indicators, ind.TECHNICAL_INDICATORS_SQL, [0, 1]),
    (jobs.moving_averages, ind.MOVING_AVERAGES_SQL, [0, 1]),
    (jobs.ema, ind.EMA_SQL, [0, 1]),
    (jobs.macd, ind.MACD_SQL, [0, 1]),
    (jobs.close_delta, ind.CLOSE_DELTA_SQL, [0, 1]),
    (jobs.average_gain_loss, ind.AVERAGE_GAIN_LOSS_SQL, [0, 1]),
    (jobs.rsi, ind.RSI_SQL, [0, 1]),
    (jobs.rsi_zones, ind.RSI_ZONES_SQL, [0, 1]),
    (jobs.rsi_zone_days, ind.RSI_ZONE_DAYS_SQL, [0, 1]),
    (jobs.macd_crossovers, ind.MACD_CROSSOVERS_SQL, [0, 1]),
    (jobs.indicator_panels, ind.INDICATOR_PANELS_SQL, [0, 1, 4]),
    (jobs.indicators_in_range, ind.INDICATORS_IN_RANGE_SQL, [0, 1]),
    (jobs.latest_signals, ind.LATEST_SIGNALS_SQL, [0]),
    (jobs.crossover_screen, ind.CROSSOVER_SCREEN_SQL, [0, 1]),
]


@pytest.mark.parametrize("job,sql,key", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_indicator_queries_match_sql(spark, odd_dir, job, sql, key):
    assert_same_rows(job(spark, odd_dir), sql_frame(odd_dir, sql), rel=1e-9, abs_=1e-9, key=key)
