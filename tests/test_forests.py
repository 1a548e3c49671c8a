"""Forest fitting: exact splits against a brute-force tree, the laws of fitted
forests, and held-out accuracy on a series with a pattern."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.functions.trees import bootstrap_counts, fit_forest, fit_tree, forest_from_nodes, grow_tree, grow_trees, predict, windows
from barflow.operators import features, forecasting
from barflow.operators.cleaning import clean_bars
from barflow.plans import analysis
from barflow.schemas import DAILY_BARS


def _brute(x, y):
    """Exhaustive greedy regression tree, lowest feature then lowest threshold on ties."""
    if len(y) < 2 or y.max() == y.min():
        return ("leaf", y.mean())
    best = None
    for f in range(x.shape[1]):
        vals = np.unique(x[:, f])
        for a, b in zip(vals[:-1], vals[1:]):
            thr = a / 2 + b / 2
            if thr == b:
                thr = a
            m = x[:, f] <= thr
            score = y[m].sum() ** 2 / m.sum() + y[~m].sum() ** 2 / (~m).sum()
            if best is None or score > best[0] * (1 + 1e-12):
                best = (score, f, thr)
    if best is None:
        return ("leaf", y.mean())
    _, f, thr = best
    m = x[:, f] <= thr
    return ("node", f, thr, _brute(x[m], y[m]), _brute(x[~m], y[~m]))


def _brute_predict(t, row):
    while t[0] == "node":
        t = t[3] if row[t[1]] <= t[2] else t[4]
    return t[1]


def _as_forest(arrays):
    f, thr, lft, rgt, val = arrays
    inner = f >= 0
    return forest_from_nodes(pd.DataFrame({
        "tree": 0, "node": np.arange(len(f)), "feature": np.where(inner, f, np.nan),
        "threshold": np.where(inner, thr, np.nan), "left_node": np.where(inner, lft, np.nan),
        "right_node": np.where(inner, rgt, np.nan), "value": np.where(inner, np.nan, val)}))


@pytest.mark.parametrize("seed", range(8))
def test_exact_tree_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n, k = int(rng.integers(2, 40)), int(rng.integers(1, 5))
    x = np.round(rng.random((n, k)) * 4) / 4
    y = rng.random(n)
    tree = _as_forest(fit_tree(x, y, np.random.default_rng(0), bootstrap=False))
    brute = _brute(x, y)
    probe = np.round(rng.random((100, k)) * 8) / 8
    assert np.allclose(predict(tree, probe), [_brute_predict(brute, r) for r in probe])


def test_equal_splits_take_the_lowest_feature_whatever_else_the_tree_holds():
    """Small labels beside large ones: sums over many rows must not blur which splits are equal."""
    rng = np.random.default_rng(5)
    z = np.abs(np.cumsum(rng.normal(size=300))) ** 3
    x, y = windows(z / z.max(), 8)
    f, thr, left, right, value = fit_tree(x, y, rng, bootstrap=False)

    def same(node, want):
        if want[0] == "leaf":
            return f[node] < 0 and value[node] == pytest.approx(want[1])
        return (f[node], thr[node]) == want[1:3] and same(left[node], want[3]) and same(right[node], want[4])

    assert same(0, _brute(x, y))


def test_trees_grown_together_are_those_grown_alone():
    rng = np.random.default_rng(8)
    x, y = np.round(rng.random((120, 6)), 1), np.round(rng.random(120), 1)
    draws = [bootstrap_counts(120, rng) for _ in range(4)]
    for together, counts in zip(grow_trees(x, y, draws), draws):
        assert all(np.array_equal(a, b) for a, b in zip(together, grow_tree(x, y, counts)))


def test_forest_is_deterministic_and_bounded():
    rng = np.random.default_rng(3)
    x, y = rng.random((50, 4)), rng.random(50)
    a = fit_forest(x, y, range(5), 42, "000001")
    b = fit_forest(x, y, range(5), 42, "000001")
    pd.testing.assert_frame_equal(a, b)
    leaves = a[a["feature"].isna()]["value"]
    assert leaves.min() >= y.min() and leaves.max() <= y.max()
    assert sorted(a["tree"].unique()) == list(range(5))


def _periodic_bars(spark, symbol="000001", n=160):
    """Made-up series with a weekly pattern, so that windows predict it well."""
    start = dt.date(2020, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), 0.0, 10 + 3 * math.sin(i * 2 * math.pi / 7) + 0.001 * i, 0.0,
             0.0, 1.0, 1.0, "1%", 1, dt.datetime(2024, 1, 1), i) for i in range(n)]
    return spark.createDataFrame(rows, DAILY_BARS)


def test_analysis_laws(spark, small_dir, tmp_path):
    run = dt.datetime(2024, 1, 7, 18, 0, 0)
    out = analysis.analyze_symbols(spark, jobs._requests(spark, small_dir), jobs._bars(spark, small_dir), run,
                                   str(tmp_path), trees=5).collect()
    status = {r.request_id: r for r in jobs.series_status(spark, small_dir).collect()}
    checked = {r.request_id: r for r in jobs.validate_requests(spark, small_dir).collect()}
    assert len(out) == len(checked)
    assert spark.read.json(f"{tmp_path}/reports").count() == sum(r.status == "ok" for r in out) > 0
    ranges = {}
    for r in out:
        want = checked[r.request_id].reason or status[r.request_id].status
        assert r.status == want
        if r.status != "ok":
            assert r.stock_code is None and r.future_price is None
            continue
        lb = checked[r.request_id].look_back
        if (r.stock_code, lb) not in ranges:
            s = jobs.clean_bars(spark, small_dir).where(F.col("symbol") == r.stock_code).orderBy("seq").collect()
            n = len(s)
            m = n - lb
            labels = [row.close for row in s[lb:lb + int(m * 0.8)]]
            ranges[(r.stock_code, lb)] = (min(labels), max(labels))
        lo, hi = ranges[(r.stock_code, lb)]
        for p in (r.future_price, r.week_final_price, r.month_final_price, r.year_final_price):
            assert lo - 1e-9 <= p <= hi + 1e-9
        assert r.prediction_changes.year == pytest.approx((r.year_final_price / r.current_price - 1) * 100)
        assert r.timestamp == "20240107_180000"
