"""Whole analysis runs over many symbols.

``analyze_symbols`` is the form-driven analysis at scale: every request is
validated and given a status; for each distinct (symbol, look-back) that can
be analysed, one forest is fitted, rolled forward a year and reported. A bad
symbol only gets a status row. ``console_forecast`` is the typed-code analysis:
the code exactly as typed, a fixed look-back of 365 and four horizon lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow import config as C
from barflow.operators import features, forecasting, forests, indicators, reports, requests
from barflow.operators.cleaning import clean_bars
from barflow.schemas import NODES
from barflow.session import fresh_path

REQUEST_COLUMNS = ("request_id", "status") + reports.REPORT_FIELDS


def _materialize_nodes(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Write fitted nodes to the shared folder and read them back, so that the
    costly fit runs once, whatever reads the forests afterwards."""
    path = fresh_path(spark, "fitted_nodes")
    nodes.write.parquet(path)
    return spark.read.schema(NODES).parquet(path)


def run_outputs(spark: SparkSession, series: DataFrame, nodes: DataFrame, run_ts: dt.datetime,
                out_dir: str, panel_symbols: DataFrame | None = None, asked: DataFrame | None = None) -> DataFrame:
    """Roll forests forward, write their reports and the run's chart series.

    With ``asked``, a report is written for each of its rows, by ``model_id``, instead of one for each model.
    Returns the reports (one row per model) with ``run_id``.
    """
    latest = features.latest_bar(series)
    paths = forecasting.forecast_paths(nodes, series).persist(StorageLevel.MEMORY_AND_DISK)
    horizons = forecasting.horizon_prices(paths, latest)
    rep = reports.forecast_report(horizons, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    written = rep if asked is None else rep.join(asked.select("model_id"), "model_id")
    reports.write_reports(written, f"{out_dir}/reports", run_ts)
    chart_symbols = series if panel_symbols is None else series.join(panel_symbols, "symbol", "left_semi")
    panels = indicators.indicator_panels(indicators.technical_indicators(chart_symbols))
    chart = reports.chart_series(panels, forecasting.forecast_series(paths, latest), run_ts)
    reports.write_series(chart, f"{out_dir}/series")
    paths.unpersist()
    return rep.select(reports.run_stamp(run_ts).alias("run_id"), *rep.columns)


def analyze_symbols(spark: SparkSession, quote_requests: DataFrame, bars: DataFrame, run_ts: dt.datetime,
                    out_dir: str, trees: int = C.TREES, seed: int = C.SEED) -> DataFrame:
    """One row per request: its status, and for 'ok' requests the report of a
    forest fitted with the request's look-back. Reports are written as JSON
    and the run's indicator and forecast series as Parquet below ``out_dir``."""
    checked = requests.validate_requests(quote_requests)
    series = clean_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
    status = requests.series_status(checked.where("valid"), bars, series)
    asked = status.where(F.col("status") == "ok").select(
        "symbol", "look_back", forests.model_id(F.col("symbol"), F.col("look_back"), seed).alias("model_id"))
    ok = asked.select("symbol", "look_back").distinct()
    nodes = _materialize_nodes(spark, forests.fit_forests(features.with_scaled(series), ok, trees, seed))
    rep = run_outputs(spark, series, nodes, run_ts, out_dir, ok.select("symbol").distinct(), asked)
    models = forecasting.models_of(nodes)
    fitted = rep.join(models, "model_id").select(
        F.col("symbol").alias("_sym"), F.col("look_back").alias("_lb"), *reports.REPORT_FIELDS)
    per_request = (checked.select("request_id", "symbol", "look_back", "reason")
                   .join(status.select("request_id", F.col("status").alias("_st")), "request_id", "left")
                   .withColumn("status", F.coalesce("reason", "_st")))
    matched = ((F.col("status") == "ok") & (F.col("symbol") == F.col("_sym"))
               & (F.col("look_back") == F.col("_lb")))
    out = per_request.join(fitted, matched, "left").select(*REQUEST_COLUMNS)
    return out


def model_accuracy(spark: SparkSession, quote_requests: DataFrame, bars: DataFrame, trees: int = C.TREES,
                   seed: int = C.SEED) -> DataFrame:
    """Held-out error of a fresh forest for every requested symbol and look-back, in price units, beside that of
    the naive forecast, which repeats the previous close. Forests see training samples only."""
    series = clean_bars(bars)
    valid = requests.validate_requests(quote_requests).where("valid")
    ok = requests.series_status(valid, bars, series).where("status = 'ok'").select("symbol", "look_back").distinct()
    nodes = _materialize_nodes(spark, forests.fit_forests(features.with_scaled(series), ok, trees, seed))
    errors = forecasting.errors_by_split(forecasting.scored_samples(nodes, series))
    return errors.join(forecasting.models_of(nodes), "model_id").select(
        "symbol", "look_back", "n_train", "n_test", "mae", "naive_mae")


def choose_look_back(spark: SparkSession, bars: DataFrame, candidates=C.LOOK_BACK_CANDIDATES, trees: int = C.TREES,
                     seed: int = C.SEED) -> DataFrame:
    """The candidate look-backs of every symbol with their errors, and which one gains most on the naive forecast.

    The held-out samples at a series' end stay out of the choice: the training samples alone are split again, forests are
    fitted on the earlier part and scored on the later one. Candidates that leave fewer than two training samples are
    absent. Of equal gains the shortest look-back is chosen.
    """
    series = clean_bars(bars)
    sizes = features.close_range(series).select("symbol", "n", F.explode(F.array_distinct(F.array(*[F.lit(int(c)) for c in candidates]))).alias("look_back"))
    training = F.floor((F.col("n") - F.col("look_back")) * F.lit(C.TRAIN_FRACTION)).cast("int")
    keys = (sizes.withColumn("m", training).where("m >= 2")
            .select("symbol", "look_back", (F.col("look_back") + F.col("m")).alias("last_seq")))
    nodes = _materialize_nodes(spark, forests.fit_forests(features.with_scaled(series), keys, trees, seed))
    errors = forecasting.errors_by_split(forecasting.scored_samples(nodes, series, ends=keys))
    best = Window.partitionBy("symbol").orderBy(F.asc_nulls_last(F.col("mae") - F.col("naive_mae")), "look_back")
    return errors.join(forecasting.models_of(nodes), "model_id").select(
        "symbol", "look_back", F.col("n_train").alias("n_fit"), F.col("n_test").alias("n_valid"), "mae", "naive_mae",
        (F.row_number().over(best) == 1).alias("chosen"))


def console_forecast(spark: SparkSession, quote_requests: DataFrame, bars: DataFrame,
                     look_back: int = C.CONSOLE_LOOK_BACK, trees: int = C.TREES, seed: int = C.SEED) -> DataFrame:
    """Four forecast lines per request whose code, exactly as typed, names a
    symbol with at least L + 2 cleaned rows; other requests give no rows."""
    series = clean_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
    sized = features.close_range(series).where(F.col("n") >= look_back + 2).select("symbol")
    asked = quote_requests.select("request_id", F.col("symbol_text").alias("symbol")).join(sized, "symbol")
    keys = asked.select("symbol").distinct().withColumn("look_back", F.lit(look_back))
    nodes = _materialize_nodes(spark, forests.fit_forests(features.with_scaled(series), keys, trees, seed))
    paths = forecasting.forecast_paths(nodes, series)
    horizons = forecasting.horizon_prices(paths, features.latest_bar(series))
    lines = reports.forecast_summary(horizons).drop("model_id")
    return asked.join(lines, "symbol").select(
        "request_id", "symbol", "horizon", "price", "direction", "change_pct", "current_text", "price_text",
        "change_text")


def report_given_forests(spark: SparkSession, nodes: DataFrame, bars: DataFrame, run_ts: dt.datetime,
                         out_dir: str) -> DataFrame:
    """Roll every stored forest forward, write its report and the run's series."""
    series = clean_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
    return run_outputs(spark, series, nodes, run_ts, out_dir)


def write_run_series(spark: SparkSession, nodes: DataFrame, bars: DataFrame, run_ts: dt.datetime,
                     out_dir: str) -> DataFrame:
    """Write the indicator panels of every symbol and the forecast series of
    every stored forest under the run's folder; return the rows read back."""
    series = clean_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
    latest = features.latest_bar(series)
    paths = forecasting.forecast_paths(nodes, series)
    panels = indicators.indicator_panels(indicators.technical_indicators(series))
    chart = reports.chart_series(panels, forecasting.forecast_series(paths, latest), run_ts)
    reports.write_series(chart, out_dir)
    stamp_text = run_ts.strftime("%Y%m%d_%H%M%S")
    back = spark.read.schema(reports.SERIES_SCHEMA).parquet(out_dir).where(F.col("run_id") == stamp_text)
    return back.select(*reports.SERIES_COLUMNS)
