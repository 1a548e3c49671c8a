"""Scoring and recursive forecasting with stored forests.

Every model is paired with its own symbol's scaled series and cogrouped with
its nodes by ``model_id``; one grouped Arrow kernel per model builds the
windows, walks all trees at once and, for forecasts, rolls the window forward
step by step on the executor. A symbol with several models is therefore spread
over several tasks, and no series or forest passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow import config as C
from barflow.functions.trees import forest_from_nodes, predict, rollout, rollouts, windows
from barflow.operators.features import with_scaled
from barflow.session import ship_package

NODE_FIELDS = ("model_id", "tree", "node", "feature", "threshold", "left_node", "right_node", "value")

SCORED = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("sample_no", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("split", T.StringType()), T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()), T.StructField("label_price", T.DoubleType()),
    T.StructField("prediction_price", T.DoubleType()), T.StructField("prev_close", T.DoubleType()),
])
PATH = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("scaled", T.DoubleType()), T.StructField("price", T.DoubleType()),
])


def models_of(nodes: DataFrame) -> DataFrame:
    """One row per stored model: its id, symbol and look-back."""
    return nodes.select("model_id", "symbol", "look_back").distinct()


def _cogroup(rows: DataFrame, nodes: DataFrame, kernel, schema) -> DataFrame:
    """Cogroup per-model rows with the model's nodes by ``model_id``."""
    ship_package(rows.sparkSession)
    left = rows.groupBy("model_id")
    # A fresh attribute for the key, since both sides may come from one table.
    right = nodes.select((F.col("model_id") + F.lit(0)).alias("model_id"), *NODE_FIELDS[1:]).groupBy("model_id")
    return left.cogroup(right).applyInPandas(kernel, schema)


def _scaled_stats(series: DataFrame) -> DataFrame:
    p = Window.partitionBy("symbol")
    return (with_scaled(series).withColumn("lo", F.min("close").over(p)).withColumn("hi", F.max("close").over(p))
            .withColumn("n", F.max("seq").over(p)))


def _score_kernel(fraction: float):
    def apply(series: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if series.empty or nodes.empty:
            return pd.DataFrame(columns=[f.name for f in SCORED.fields])
        series = series.sort_values("seq", kind="stable")
        look_back = int(series["look_back"].iloc[0])
        z = series["scaled"].to_numpy(dtype="float64")
        x, label = windows(z, look_back)
        m = len(label)
        if m == 0:
            return pd.DataFrame(columns=[f.name for f in SCORED.fields])
        pred = predict(forest_from_nodes(nodes), np.where(np.isnan(x), np.inf, x))
        lo, hi = float(series["lo"].iloc[0]), float(series["hi"].iloc[0])
        rng = 1.0 if hi == lo else hi - lo
        sample_no = np.arange(1, m + 1)
        close = series["close"].to_numpy(dtype="float64")
        return pd.DataFrame({
            "model_id": series["model_id"].iloc[0], "symbol": series["symbol"].iloc[0],
            "sample_no": sample_no.astype("int32"), "date": series["date"].to_numpy()[look_back:],
            "split": np.where(sample_no <= np.floor(m * fraction), "train", "test"),
            "label": label, "prediction": pred, "label_price": label * rng + lo,
            "prediction_price": pred * rng + lo, "prev_close": close[look_back - 1:-1],
        })
    return apply


def scored_samples(nodes: DataFrame, series: DataFrame, fraction: float = C.TRAIN_FRACTION, ends: DataFrame | None = None) -> DataFrame:
    """Every model's predictions on all look-back samples of its own symbol,
    plus the close of the row before each label (for the naive benchmark).

    With ``ends`` (symbol, look_back, last_seq), samples after that row are neither scored nor counted in the split.
    """
    stats = _scaled_stats(series).select("symbol", "seq", "date", "close", "scaled", "lo", "hi")
    paired = models_of(nodes).join(stats, "symbol")
    if ends is not None:
        paired = paired.join(ends, ["symbol", "look_back"]).where("seq <= last_seq").drop("last_seq")
    return _cogroup(paired, nodes, _score_kernel(fraction), SCORED)


def errors_by_split(scored: DataFrame) -> DataFrame:
    """Samples of each model before and after the split, and the mean errors of its predictions and of the naive forecast after it."""
    test, label = F.col("split") == "test", F.col("label_price")
    return scored.groupBy("model_id").agg(
        F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        F.avg(F.when(test, F.abs(F.col("prediction_price") - label))).alias("mae"),
        F.avg(F.when(test, F.abs(F.col("prev_close") - label))).alias("naive_mae"))


def score_samples(nodes: DataFrame, series: DataFrame) -> DataFrame:
    return scored_samples(nodes, series).drop("prev_close")


def holdout_error(nodes: DataFrame, series: DataFrame) -> DataFrame:
    """Mean absolute error of each model on its held-out samples, in price
    units, against the naive forecast that repeats the previous close."""
    test = scored_samples(nodes, series).where(F.col("split") == "test")
    return test.groupBy("model_id", "symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("prediction_price") - F.col("label_price"))).alias("mae"),
        F.avg(F.abs(F.col("prev_close") - F.col("label_price"))).alias("naive_mae"))


def _path_kernel(steps: int, mode: str):
    shift = 1 if mode == "default" else 0

    def apply(seed_rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if seed_rows.empty or nodes.empty:
            return pd.DataFrame(columns=[f.name for f in PATH.fields])
        seed_rows = seed_rows.sort_values("seq", kind="stable")
        look_back = int(seed_rows["look_back"].iloc[0])
        z = seed_rows["scaled"].to_numpy(dtype="float64")
        seed = z[len(z) - look_back - shift:len(z) - shift]
        path = rollout(forest_from_nodes(nodes), seed, steps)
        lo, hi = float(seed_rows["lo"].iloc[0]), float(seed_rows["hi"].iloc[0])
        rng = 1.0 if hi == lo else hi - lo
        last = pd.Timestamp(seed_rows["date"].iloc[-1])
        step = np.arange(1, steps + 1)
        return pd.DataFrame({
            "model_id": seed_rows["model_id"].iloc[0], "symbol": seed_rows["symbol"].iloc[0],
            "step": step.astype("int32"), "date": (last + pd.to_timedelta(step, unit="D")).date,
            "scaled": path, "price": path * rng + lo,
        })
    return apply


def forecast_paths(nodes: DataFrame, series: DataFrame, steps: int = C.YEAR_STEPS,
                   mode: str = "default") -> DataFrame:
    """Roll every model forward ``steps`` bars from its symbol's seed window.

    Only the last L + 1 rows of each symbol travel to the kernel, with the
    symbol's scaler range; models whose symbol has fewer than L + 1 rows give
    no rows. Steps are bars, dated as calendar days after the last bar.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    stats = _scaled_stats(series).select("symbol", "seq", "date", "scaled", "lo", "hi", "n")
    seeds = (models_of(nodes).join(stats, "symbol")
             .where((F.col("n") >= F.col("look_back") + 1) & (F.col("seq") >= F.col("n") - F.col("look_back"))))
    return _cogroup(seeds, nodes, _path_kernel(steps, mode), PATH)


def horizon_prices(paths: DataFrame, latest: DataFrame, horizons=C.HORIZONS) -> DataFrame:
    """Current price and the path's price at each horizon, one row per model."""
    picks = [F.max(F.when(F.col("step") == h, F.col("price"))).alias(f"p{h}") for h in horizons]
    wide = paths.where(F.col("step").isin(list(horizons))).groupBy("model_id", "symbol").agg(*picks)
    return (wide.join(latest.select("symbol", F.col("close").alias("current_price")), "symbol")
            .select("model_id", "symbol", "current_price", *[f"p{h}" for h in horizons]))


def forecast_series(paths: DataFrame, latest: DataFrame) -> DataFrame:
    """The current price as step 0 on its own date, then the dated path.

    The first step of a path brings the current price along, so that forests are rolled forward once.
    """
    now = latest.select("symbol", F.struct(F.lit(0).alias("step"), "date", F.lit("actual").alias("kind"), F.col("close").alias("price")).alias("now"))
    own = F.struct("step", "date", F.lit("forecast").alias("kind"), "price")
    points = F.when((F.col("step") == 1) & F.col("now").isNotNull(), F.array("now", own)).otherwise(F.array(own))
    return paths.join(now, "symbol", "left").select("model_id", "symbol", F.explode(points).alias("point")).select("model_id", "symbol", "point.*")


PAST_FORECASTS = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("symbol", T.StringType()), T.StructField("horizon", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("forecast", T.DoubleType()), T.StructField("current", T.DoubleType()),
    T.StructField("actual", T.DoubleType()),
])


def _past_kernel(fraction: float, horizons: tuple[int, ...], names: tuple[str, ...]):
    def apply(series: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame(columns=[f.name for f in PAST_FORECASTS.fields])
        if series.empty or nodes.empty:
            return none
        series = series.sort_values("seq", kind="stable")
        look_back, n = int(series["look_back"].iloc[0]), len(series)
        x, label = windows(series["scaled"].to_numpy(dtype="float64"), look_back)
        start = np.arange(int(np.floor(len(label) * fraction)), len(label))
        row = start + look_back  # the row of each start's label
        reach = np.array([max((h for h in horizons if r + h < n), default=0) for r in row.tolist()], dtype=np.int64)
        if not reach.any():
            return none
        paths = rollouts(forest_from_nodes(nodes), x[start], int(reach.max()), reach)
        lo, hi = float(series["lo"].iloc[0]), float(series["hi"].iloc[0])
        close, dates = series["close"].to_numpy(dtype="float64"), series["date"].to_numpy()
        out = []
        for h, name in zip(horizons, names):
            own = np.flatnonzero(row + h < n)
            own = own[~np.isnan(paths[own, h - 1])] if len(own) else own
            if len(own):
                out.append(pd.DataFrame({
                    "model_id": series["model_id"].iloc[0], "symbol": series["symbol"].iloc[0], "horizon": name, "date": dates[row[own]],
                    "forecast": paths[own, h - 1] * (1.0 if hi == lo else hi - lo) + lo, "current": close[row[own]], "actual": close[row[own] + h]}))
        return pd.concat(out, ignore_index=True) if out else none
    return apply


def past_forecasts(nodes: DataFrame, series: DataFrame, fraction: float = C.TRAIN_FRACTION) -> DataFrame:
    """What each model would have forecast on every held-out day whose outcome is known: one row a day and horizon.

    All days of a model are rolled forward together, each only as far as its longest horizon with an outcome.
    """
    stats = _scaled_stats(series).select("symbol", "seq", "date", "close", "scaled", "lo", "hi")
    paired = models_of(nodes).join(stats, "symbol")
    return _cogroup(paired, nodes, _past_kernel(fraction, C.HORIZONS, C.HORIZON_NAMES), PAST_FORECASTS)


def backtest_horizons(past: DataFrame) -> DataFrame:
    """Mean error of each model at each horizon, that of the naive forecast, which repeats the current price, and how often the
    direction was right."""
    forecast, current, actual = F.col("forecast"), F.col("current"), F.col("actual")
    return past.groupBy("model_id", "symbol", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(forecast - actual)).alias("mae"), F.avg(F.abs(current - actual)).alias("naive_mae"),
        F.count_if((forecast > current) == (actual > current)).alias("hits"))


def forecast_intervals(prices: DataFrame, past: DataFrame, percent: int = 90) -> DataFrame:
    """Each model's forecast prices with the margin that ``percent`` in 100 of its held-out forecasts would have kept.

    With n past errors the margin is the k-th smallest, k the smallest whole number of at least percent / 100 * (n + 1). With too
    few errors for that it is NULL. ``prices`` comes from ``horizon_prices``; errors of a model are bounded by its calendar.
    """
    errors = past.groupBy("model_id", "horizon").agg(F.sort_array(F.collect_list(F.abs(F.col("forecast") - F.col("actual")))).alias("errors"))
    columns = F.array(*[F.struct(F.lit(name).alias("horizon"), F.col(f"p{h}").alias("price")) for h, name in zip(C.HORIZONS, C.HORIZON_NAMES)])
    long = prices.select("model_id", "symbol", F.explode(columns).alias("h")).select("model_id", "symbol", "h.*").join(errors, ["model_id", "horizon"], "left")
    n = F.when(F.col("errors").isNull(), 0).otherwise(F.size("errors"))
    k = F.floor((percent * (F.col("n") + 1) + 99) / 100).cast("int")
    margin = F.when(F.col("k") <= F.col("n"), F.try_element_at("errors", F.greatest("k", F.lit(1))))
    return (long.withColumn("n", n.cast("bigint")).withColumn("k", k).withColumn("margin", margin)
            .select("model_id", "symbol", "horizon", "n", "price", "margin", (F.col("price") - F.col("margin")).alias("low"),
                    (F.col("price") + F.col("margin")).alias("high")))
