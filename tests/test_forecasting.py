"""Scoring, rollout, reports and chart series with a hand-written forest, and
agreement with a plain tree walk over the stored forests."""

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.functions import trees
from barflow.operators import features, forecasting
from barflow.operators.cleaning import clean_bars
from barflow.plans import analysis
from barflow.schemas import DAILY_BARS, NODES

D = dt.date
RUN = dt.datetime(2024, 1, 7, 18, 0, 0)


def _bars(spark, closes, symbol="000001"):
    rows = [(symbol, D(2024, 1, 1) + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 1.0, 1.0, "1%",
             1, dt.datetime(2024, 6, 1), i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, DAILY_BARS)


def _fixed_forest(spark, model_id=1, symbol="000001", look_back=2):
    """Test input, not a trained model: two stumps whose mean is easy to follow."""
    rows = [(model_id, symbol, look_back, 0, 0, look_back - 1, 0.4, 1, 2, None),
            (model_id, symbol, look_back, 0, 1, None, None, None, None, 0.75),
            (model_id, symbol, look_back, 0, 2, None, None, None, None, 0.25),
            (model_id, symbol, look_back, 1, 0, 0, 0.6, 1, 2, None),
            (model_id, symbol, look_back, 1, 1, None, None, None, None, 0.5),
            (model_id, symbol, look_back, 1, 2, None, None, None, None, 0.0)]
    return spark.createDataFrame(rows, NODES)


@pytest.fixture(scope="module")
def worked(spark):
    series = clean_bars(_bars(spark, [10, 20, 30, 40, 50, 30, 20]))
    return series, _fixed_forest(spark)


def test_rollout_of_fixed_forest(spark, worked):
    series, nodes = worked
    path = {r.step: r for r in forecasting.forecast_paths(nodes, series, 365).collect()}
    assert [path[k].price for k in range(1, 8)] == pytest.approx([15, 35, 25, 25, 35, 25, 25])
    assert path[30].price == pytest.approx(25) and path[365].price == pytest.approx(35)
    assert (path[1].date, path[7].date, path[30].date, path[365].date) == (
        D(2024, 1, 8), D(2024, 1, 14), D(2024, 2, 6), D(2025, 1, 6))
    latest = {r.step: r.price for r in forecasting.forecast_paths(nodes, series, 30, mode="latest").collect()}
    assert [latest[k] for k in range(1, 8)] == pytest.approx([35, 25, 25, 35, 25, 25, 35])
    week = {r.step: r.price for r in forecasting.forecast_paths(nodes, series, 7).collect()}
    assert week == {k: path[k].price for k in range(1, 8)}


def test_forecast_series_has_actual_point(spark, worked):
    series, nodes = worked
    paths = forecasting.forecast_paths(nodes, series)
    out = forecasting.forecast_series(paths, features.latest_bar(series)).collect()
    assert len(out) == 366
    actual = [r for r in out if r.kind == "actual"]
    assert [(r.step, r.date, r.price) for r in actual] == [(0, D(2024, 1, 7), 20.0)]


def test_forecast_series_rolls_each_forest_forward_once(spark, worked):
    series, nodes = clean_bars(_bars(spark, [1.0, 2.0, 3.0, 4.0, 5.0])), _fixed_forest(spark)
    rolled = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rolled.add(batch.num_rows)
            yield batch

    paths = forecasting.forecast_paths(nodes, series, steps=10)
    rows = forecasting.forecast_series(paths.mapInArrow(counted, paths.schema), features.latest_bar(series)).collect()
    assert len(rows) == 11 and rolled.value == 10


def test_one_window_walks_trees_like_many(odd_dir):
    nodes = pd.read_parquet(f"{odd_dir}/forest_nodes.parquet")
    rng = np.random.default_rng(4)
    for _, own in list(nodes.groupby("model_id"))[:30]:
        forest, seed = trees.forest_from_nodes(own), rng.random(int(own["look_back"].iloc[0]))
        seed[rng.random(len(seed)) < 0.02] = np.nan
        np.testing.assert_array_equal(trees.rollout(forest, seed, 40), trees.rollouts(forest, seed[None, :], 40)[0])


def test_whole_forests_are_walked_without_checks():
    """Walks through a forest without gaps need no checks on the way, and end in the leaves that a walk with checks reaches."""
    rng = np.random.default_rng(4)
    x = np.round(rng.random((80, 12)), 1)
    x[3, 2] = np.inf
    forest = trees.forest_from_nodes(trees.fit_forest(x[5:60], rng.random(55), range(6), 1, "a"))
    seeds, ends = x[:20], np.arange(20)
    fast, paths = trees.predict(forest, x), trees.rollouts(forest, seeds, 20, ends)
    assert forest.levels is not None
    forest.levels = None  # as for a forest with gaps
    assert fast.tolist() == trees.predict(forest, x).tolist()
    np.testing.assert_array_equal(paths, trees.rollouts(forest, seeds, 20, ends))
    looped = trees.Forest(*(np.array(a) for a in ([0, 0], [0.5, 0.5], [1, 0], [1, 0], [np.nan, np.nan], [0])))
    assert looped.levels is None and np.isnan(trees.predict(looped, x)).all()


def test_short_series_gives_no_forecast(spark):
    series = clean_bars(_bars(spark, [1, 2]))
    assert forecasting.forecast_paths(_fixed_forest(spark), series).count() == 0


def _walk(trees, x):
    """Mean leaf value over trees; None when a walk meets a missing threshold,
    a missing child or a leaf without a value."""
    total = 0.0
    for nodes in trees.values():
        n = nodes.get(0)
        steps = 0
        while n is not None and n["feature"] is not None and steps <= len(nodes):
            if n["threshold"] is None or n["left_node"] is None or n["right_node"] is None:
                return None
            n = nodes.get(n["left_node"] if x[n["feature"]] <= n["threshold"] else n["right_node"])
            steps += 1
        if n is None or n["feature"] is not None or n["value"] is None:
            return None
        total += n["value"]
    return total / len(trees)


def test_scores_match_a_plain_tree_walk(spark, odd_dir):
    nodes = jobs._nodes(spark, odd_dir).collect()
    forests = {}
    for r in nodes:
        forests.setdefault(r.model_id, {}).setdefault(r.tree, {})[r.node] = r.asDict()
    samples = {}
    for m, sym_lb in {r.model_id: (r.symbol, r.look_back) for r in nodes}.items():
        samples[m] = sym_lb
    scaled = {}
    for r in features.with_scaled(jobs.clean_bars(spark, odd_dir)).collect():
        scaled.setdefault(r.symbol, {})[r.seq] = r.scaled
    out = jobs.score_samples(spark, odd_dir).collect()
    assert out
    seen = set()
    for r in out:
        symbol, lb = samples[r.model_id]
        z = scaled[symbol]
        x = [z[s] for s in range(r.sample_no, r.sample_no + lb)]
        want = _walk(forests[r.model_id], x)
        if want is None:
            assert r.prediction is None
        else:
            assert r.prediction == pytest.approx(want, abs=1e-12)
        assert r.label == z[r.sample_no + lb]
        seen.add(r.model_id)
    expected = {m for m, (s, lb) in samples.items() if s in scaled and len(scaled[s]) > lb}
    assert seen == expected


def test_stored_forest_laws(spark, odd_dir):
    year = jobs.forecast_year(spark, odd_dir)
    per_model = {r[0]: r[1] for r in year.groupBy("model_id").count().collect()}
    assert set(per_model.values()) == {365}
    leaves = (jobs._nodes(spark, odd_dir).where("feature IS NULL").groupBy("model_id")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    bad = year.join(leaves, "model_id").where((F.col("scaled") < F.col("lo") - 1e-12)
                                             | (F.col("scaled") > F.col("hi") + 1e-12))
    assert bad.count() == 0
    month = jobs.forecast_month(spark, odd_dir)
    joined = month.alias("m").join(year.alias("y"), ["model_id", "step"])
    assert joined.count() == month.count() == 30 * len(per_model)
    assert joined.where(F.col("m.price") != F.col("y.price")).count() == 0


def test_write_series_reads_back(spark, small_dir, tmp_path):
    out = str(tmp_path / "series")
    back = jobs.write_series(spark, small_dir, RUN, out)
    panels = jobs.indicator_panels(spark, small_dir).count()
    fc = jobs.forecast_series(spark, small_dir).count()
    written = back.count()
    assert written == panels + fc
    assert back.where("kind = 'indicator' AND model_id IS NOT NULL").count() == 0
    assert back.where("panel = 'forecast' AND series != kind").count() == 0
    again = analysis.write_run_series(spark, jobs._nodes(spark, small_dir), jobs._bars(spark, small_dir), RUN, out)
    assert again.count() == written
