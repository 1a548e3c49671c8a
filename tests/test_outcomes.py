"""Missing history, what followed signals, and the accuracy of fresh forests."""

import datetime as dt

import pytest

from barflow import jobs
from barflow.operators import outcomes
from barflow.operators.cleaning import clean_bars
from barflow.operators.indicators import macd_crossovers, rsi_zones, technical_indicators
from barflow.plans import analysis
from barflow.schemas import DAILY_BARS
from tests.helpers import assert_same_rows, sql_frame

TS = dt.datetime(2024, 6, 1)


def _bars(spark, closes, symbol="000001", skip=()):
    rows = [(symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, 1.0, 1.0, "1%", 1, TS, i)
            for i, c in enumerate(closes) if i not in skip]
    return spark.createDataFrame(rows, DAILY_BARS)


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_backfill_plan_matches_listing_of_sessions(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.backfill_plan(spark, base), sql_frame(base, outcomes.BACKFILL_PLAN_SQL))


def test_backfill_plan_worked_example(spark):
    """Sessions are days 1 to 8; B starts on day 2 with a broken bar, lacks 4 and 5, and ends on day 6."""
    bars = _bars(spark, [1.0] * 8).unionByName(_bars(spark, [1.0, None, 1.0, 1.0, None, 1.0], "B", skip=(0, 3)))
    day = lambda n: dt.date(2024, 1, n)
    assert_same_rows(outcomes.backfill_plan(bars), [
        ("B", day(2), day(2), 1, 1), ("B", day(4), day(5), 2, 1), ("B", day(7), day(8), 2, 0)])
    assert outcomes.backfill_plan(bars.limit(0)).count() == 0


def test_signal_outcomes_match_plain_counts(spark):
    closes = [float(20 + (i * i) % 17 + i % 5) for i in range(90)]
    closes[40] = 0.0
    series = clean_bars(_bars(spark, closes))
    at = {"any": range(1, len(closes) + 1)}
    for r in macd_crossovers(series).collect():
        at.setdefault(r.kind, []).append(r.seq)
    zones = {r.seq: r.zone for r in rsi_zones(series).collect()}
    for seq, zone in zones.items():
        if zone in ("overbought", "oversold") and zones.get(seq - 1) != zone:
            at.setdefault(zone, []).append(seq)
    expected = []
    for signal, seqs in at.items():
        for h in (1, 7, 30, 365):
            found = [(closes[s + h - 1] / closes[s - 1] - 1) * 100 for s in seqs if s + h <= len(closes) and closes[s - 1]]
            if found:
                expected.append((signal, h, len(found), sum(c > 0 for c in found), sum(found) / len(found)))
    assert_same_rows(outcomes.signal_outcomes(technical_indicators(series)), expected, key=[0, 1])


def test_fresh_forests_beat_the_naive_forecast_on_a_cycle(spark):
    asked = spark.createDataFrame(
        [(1, "000001", "30", TS), (2, " 000001", "30", TS), (3, "000001", "1000", TS), (4, "none", "30", TS)],
        "request_id long, symbol_text string, look_back_text string, submitted_at timestamp")
    rows = analysis.model_accuracy(spark, asked, _bars(spark, [10.0, 14.0, 11.0, 17.0, 12.0] * 40), trees=5).collect()
    assert [(r.symbol, r.look_back, r.n_train, r.n_test) for r in rows] == [("000001", 30, 136, 34)]
    assert rows[0].mae < rows[0].naive_mae / 10


def test_the_look_back_is_chosen_before_the_held_out_samples(spark):
    """Closes repeat a cycle, except in the held-out tail, which must not matter."""
    cycle = [10.0, 14.0, 11.0, 17.0, 12.0] * 20
    run = lambda tail: analysis.choose_look_back(spark, _bars(spark, cycle[:85] + tail).unionByName(_bars(spark, [1.0, 2.0, 4.0], "B")), (5, 1, 5, 98), trees=5)
    rows = sorted(run(cycle[85:]).collect())
    # B has two samples with a look-back of 1, of which one trains: too few. 98 leaves the long series two samples, too.
    assert [(r.symbol, r.look_back, r.n_fit, r.n_valid) for r in rows] == [("000001", 1, 63, 16), ("000001", 5, 60, 16)]
    assert sum(r.chosen for r in rows) == 1
    assert min(rows, key=lambda r: (r.mae - r.naive_mae, r.look_back)).chosen
    for r in rows:
        ahead = range(r.look_back + r.n_fit, r.look_back + r.n_fit + r.n_valid)
        assert r.naive_mae == pytest.approx(sum(abs(cycle[i] - cycle[i - 1]) for i in ahead) / r.n_valid)
        assert r.mae < r.naive_mae / 10
    # Other prices within the same range on held-out days change nothing.
    assert_same_rows(run([13.0] * 15), rows, key=[0, 1])
    assert analysis.choose_look_back(spark, _bars(spark, [1.0]).limit(0)).count() == 0
