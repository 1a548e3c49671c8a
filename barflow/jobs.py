"""Named jobs: each reads the landed tables below ``base_dir`` and returns the
result as a DataFrame. They fix the parameters that the underlying operators
take, using the defaults of :mod:`barflow.config` unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barflow import config as C
from barflow.operators import (cleaning, features, forecasting, forests, histories, indicators, merging, outcomes, payloads,
                               reconciling, reports, requests)
from barflow.plans import analysis, ingest, retraining
from barflow.session import fresh_path, work_path
from barflow.sources import read_stream, read_table
from barflow.streaming import jobs as streams


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_bars(_bars(spark, base_dir))


def _indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.technical_indicators(_series(spark, base_dir))


# Cleaning -----------------------------------------------------------------

def clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, numbered daily series of every symbol."""
    return _series(spark, base_dir)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed daily rows with a value in every bar column."""
    return cleaning.drop_incomplete(_bars(spark, base_dir))


def distinct_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct daily bars with their number of landed copies."""
    return cleaning.distinct_bars(_bars(spark, base_dir))


def history_range(spark: SparkSession, base_dir: str, start: dt.date = C.HISTORY_START,
                  as_of: dt.date | None = None, symbols=None) -> DataFrame:
    """Cleaned series from ``start`` (2014-01-01) to ``as_of`` (today), both inclusive."""
    return cleaning.history_range(_bars(spark, base_dir), start, as_of or dt.date.today(), symbols)


def bar_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each daily bar and the time during which it stood."""
    return histories.bar_versions(_bars(spark, base_dir))


def market_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole market on each day."""
    return histories.market_days(_indicators(spark, base_dir))


# Indicators ---------------------------------------------------------------

def technical_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned bar with MA5, MA20, MACD, signal and RSI."""
    return _indicators(spark, base_dir)


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.moving_averages(_series(spark, base_dir))


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.ema(_series(spark, base_dir))


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.macd(_series(spark, base_dir))


def close_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.close_delta(_series(spark, base_dir))


def average_gain_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.average_gain_loss(_series(spark, base_dir))


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.rsi(_series(spark, base_dir))


def rsi_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.rsi_zones(_series(spark, base_dir))


def rsi_zone_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.rsi_zone_days(indicators.rsi_zones(_series(spark, base_dir)))


def macd_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.macd_crossovers(_series(spark, base_dir))


def indicator_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.indicator_panels(_indicators(spark, base_dir))


def indicators_in_range(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 1, 1),
                        end: dt.date = dt.date(2025, 12, 31), symbols=None) -> DataFrame:
    """Indicators of the calendar year 2025 by default, computed over the whole history."""
    return indicators.indicators_in_range(_indicators(spark, base_dir), start, end, symbols)


def latest_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.latest_signals(_indicators(spark, base_dir))


def crossover_screen(spark: SparkSession, base_dir: str, k: int = C.SCREEN_BARS) -> DataFrame:
    return indicators.crossover_screen(_indicators(spark, base_dir), k)


def signal_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether crossovers and RSI zones foretold later changes of the close."""
    return outcomes.signal_outcomes(_indicators(spark, base_dir))


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of each symbol's daily history to request from the feed again."""
    return outcomes.backfill_plan(_bars(spark, base_dir))


# Features -----------------------------------------------------------------


def _scaled(spark, base_dir):
    return features.with_scaled(_series(spark, base_dir))


def close_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.close_range(_series(spark, base_dir))


def latest_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.latest_bar(_series(spark, base_dir))


def tail_dates(spark: SparkSession, base_dir: str, k: int = C.SCREEN_BARS) -> DataFrame:
    return features.tail_dates(_series(spark, base_dir), k)


def scale_close(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.scale_close(_series(spark, base_dir))


def lookback_samples(spark: SparkSession, base_dir: str, look_back: int = C.LOOK_BACK) -> DataFrame:
    return features.lookback_samples(_scaled(spark, base_dir), look_back)


def chronological_split(spark: SparkSession, base_dir: str, look_back: int = C.LOOK_BACK) -> DataFrame:
    return features.chronological_split(features.lookback_samples(_scaled(spark, base_dir), look_back))


def seed_window(spark: SparkSession, base_dir: str, look_back: int = C.LOOK_BACK,
                mode: str = "default") -> DataFrame:
    return features.seed_window(_scaled(spark, base_dir), look_back, mode)


def forecast_calendar(spark: SparkSession, base_dir: str, horizon: int = C.YEAR_STEPS) -> DataFrame:
    return features.forecast_calendar(features.latest_bar(_series(spark, base_dir)), horizon)


# Two sources ----------------------------------------------------------------

def _weekly(spark, base_dir):
    return read_table(spark, base_dir, "weekly_bars")


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return merging.union_sources(_bars(spark, base_dir), _weekly(spark, base_dir))


def reconcile_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekly bar beside the same week from daily bars, and weeks that one feed lacks."""
    return reconciling.reconcile_feeds(read_table(spark, base_dir, "weekly_bars"), _bars(spark, base_dir))


def first_bar_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return merging.first_bar_per_date(union_sources(spark, base_dir))


def merge_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return merging.merge_sources(_bars(spark, base_dir), _weekly(spark, base_dir))


# Requests -------------------------------------------------------------------

def _requests(spark, base_dir):
    return read_table(spark, base_dir, "quote_requests")


def _valid(spark, base_dir):
    return requests.validate_requests(_requests(spark, base_dir)).where("valid")


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.validate_requests(_requests(spark, base_dir))


def feed_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.feed_symbols(_requests(spark, base_dir))


def series_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.series_status(_valid(spark, base_dir), _bars(spark, base_dir), _series(spark, base_dir))


def run_labels(spark: SparkSession, base_dir: str, run_ts=C.DEFAULT_RUN_TS) -> DataFrame:
    return requests.run_labels(_valid(spark, base_dir), run_ts)


# Forecasts with stored forests ------------------------------------------------


def _nodes(spark, base_dir):
    return read_table(spark, base_dir, "forest_nodes")


def score_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.score_samples(_nodes(spark, base_dir), _series(spark, base_dir))


def holdout_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.holdout_error(_nodes(spark, base_dir), _series(spark, base_dir))


def _paths(spark, base_dir, steps):
    return forecasting.forecast_paths(_nodes(spark, base_dir), _series(spark, base_dir), steps)


def forecast_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _paths(spark, base_dir, C.YEAR_STEPS)


def forecast_next(spark: SparkSession, base_dir: str) -> DataFrame:
    return _paths(spark, base_dir, 1)


def forecast_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _paths(spark, base_dir, 7)


def forecast_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _paths(spark, base_dir, 30)


def _horizons(spark, base_dir):
    series = _series(spark, base_dir)
    paths = forecasting.forecast_paths(_nodes(spark, base_dir), series, C.YEAR_STEPS)
    return forecasting.horizon_prices(paths, features.latest_bar(series))


def horizon_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _horizons(spark, base_dir)


def forecast_series(spark: SparkSession, base_dir: str) -> DataFrame:
    series = _series(spark, base_dir)
    paths = forecasting.forecast_paths(_nodes(spark, base_dir), series, C.YEAR_STEPS)
    return forecasting.forecast_series(paths, features.latest_bar(series))


def forecast_report(spark: SparkSession, base_dir: str, run_ts=C.DEFAULT_RUN_TS) -> DataFrame:
    return reports.forecast_report(_horizons(spark, base_dir), run_ts)


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.forecast_summary(_horizons(spark, base_dir))


def backtest_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the reported forecasts would have turned out on every held-out day, for each stored forest."""
    return forecasting.backtest_horizons(forecasting.past_forecasts(_nodes(spark, base_dir), _series(spark, base_dir)))


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reported forecast with the margin that nine in ten held-out forecasts would have kept."""
    past = forecasting.past_forecasts(_nodes(spark, base_dir), _series(spark, base_dir))
    return forecasting.forecast_intervals(_horizons(spark, base_dir), past)


def _own_dir(spark: SparkSession, kind: str, name: str, base_dir: str) -> str:
    """A job's default folder for what it writes, one for each input."""
    return work_path(spark, kind, name, hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:16])


def report_given_forests(spark: SparkSession, base_dir: str, run_ts=C.DEFAULT_RUN_TS,
                         out_dir: str | None = None) -> DataFrame:
    """Reports of every stored forest, written as JSON below ``out_dir``."""
    out = out_dir or _own_dir(spark, "runs", "given_forests", base_dir)
    return analysis.report_given_forests(spark, _nodes(spark, base_dir), _bars(spark, base_dir), run_ts, out)


def write_series(spark: SparkSession, base_dir: str, run_ts=C.DEFAULT_RUN_TS,
                 out_dir: str | None = None) -> DataFrame:
    """Chart series of every symbol and stored forest, written below ``out_dir``."""
    out = out_dir or _own_dir(spark, "runs", "series", base_dir)
    return analysis.write_run_series(spark, _nodes(spark, base_dir), _bars(spark, base_dir), run_ts, out)


# Fitting and whole runs ---------------------------------------------------------

def fit_symbol_forests(spark: SparkSession, base_dir: str, look_back: int = C.LOOK_BACK,
                       trees: int = C.TREES, seed: int = C.SEED) -> DataFrame:
    return forests.fit_symbol_forests(_series(spark, base_dir), look_back, trees, seed)


def fit_pooled_forest(spark: SparkSession, base_dir: str, look_back: int = C.LOOK_BACK,
                      trees: int = C.TREES, seed: int = C.SEED) -> DataFrame:
    return forests.fit_pooled_forest(_series(spark, base_dir), look_back, trees, seed)


def refresh_forests(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit those stored forests again whose symbol's history has changed since their fit.

    Without ``store_dir`` the landed forests are copied to a new store first.
    """
    return retraining.refresh_forests(spark, _bars(spark, base_dir), store_dir or fresh_path(spark, "forest_store"), _nodes(spark, base_dir))


def analyze_symbols(spark: SparkSession, base_dir: str, run_ts=C.DEFAULT_RUN_TS,
                    out_dir: str | None = None) -> DataFrame:
    """The form-driven analysis of every request; reports and series are written below ``out_dir``."""
    out = out_dir or _own_dir(spark, "runs", "analysis", base_dir)
    return analysis.analyze_symbols(spark, _requests(spark, base_dir), _bars(spark, base_dir), run_ts, out)


def model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of fresh forests for every requested symbol and look-back."""
    return analysis.model_accuracy(spark, _requests(spark, base_dir), _bars(spark, base_dir))


def choose_look_back(spark: SparkSession, base_dir: str, candidates=C.LOOK_BACK_CANDIDATES) -> DataFrame:
    """Which look-back to enter for each symbol, judged before the held-out samples."""
    return analysis.choose_look_back(spark, _bars(spark, base_dir), candidates)


def console_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.console_forecast(spark, _requests(spark, base_dir), _bars(spark, base_dir))


# Feed documents ---------------------------------------------------------------


def _daily_docs(spark, base_dir):
    return read_table(spark, base_dir, "daily_payloads")


def _weekly_docs(spark, base_dir):
    return read_table(spark, base_dir, "weekly_payloads")


def json_payload_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.json_payload_rejects(_daily_docs(spark, base_dir))


def parse_json_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.parse_json_bars(_daily_docs(spark, base_dir))


def adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every downloaded daily history, adjusted for splits and dividends by the changes that the feed states."""
    return histories.adjusted_bars(payloads.json_bars(payloads.with_json_checks(_daily_docs(spark, base_dir)), change=True))


def text_payload_rejects(spark: SparkSession, base_dir: str, reject_404: bool = False) -> DataFrame:
    docs = _weekly_docs(spark, base_dir)
    return payloads.text_payload_rejects(docs, payloads.text_lines(docs, reject_404), reject_404)


def text_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.text_line_rejects(payloads.text_lines(_weekly_docs(spark, base_dir)))


def parse_text_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.text_bars(payloads.text_lines(_weekly_docs(spark, base_dir)))


def parse_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _weekly_docs(spark, base_dir)
    return payloads.parse_counts(docs, payloads.text_lines(docs))


def feed_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _weekly_docs(spark, base_dir)
    lines = payloads.text_lines(docs).persist(StorageLevel.MEMORY_AND_DISK)
    return payloads.feed_reject_summary(payloads.with_json_checks(_daily_docs(spark, base_dir)),
                                        payloads.with_text_status(docs, lines), lines)


def ingest_daily_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingestion of daily documents; bars and quarantine are written below ``out_dir``."""
    out = out_dir or _own_dir(spark, "ingest", "daily", base_dir)
    return ingest.ingest_daily_payloads(spark, _daily_docs(spark, base_dir), out)


def ingest_weekly_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingestion of weekly documents; bars and quarantines are written below ``out_dir``."""
    out = out_dir or _own_dir(spark, "ingest", "weekly", base_dir)
    return ingest.ingest_weekly_payloads(spark, _weekly_docs(spark, base_dir), out)


def ingest_two_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_two_sources(_daily_docs(spark, base_dir), _weekly_docs(spark, base_dir))


def upsert_daily_bars(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge landed bars and parsed daily documents into the bar store below ``store_dir``."""
    store = store_dir or _own_dir(spark, "store", "daily_bars", base_dir)
    return ingest.upsert_bars(spark, ingest.store_candidates(_bars(spark, base_dir), _daily_docs(spark, base_dir)),
                              store)


# Streams -----------------------------------------------------------------------

def stream_ingest_daily_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 max_files: int = 1) -> DataFrame:
    """Streaming ingestion of daily documents; resumes from its checkpoint below ``out_dir``."""
    out = out_dir or _own_dir(spark, "streams", "daily_payloads", base_dir)
    return streams.ingest_daily_stream(spark, read_stream(spark, base_dir, "daily_payloads", max_files), out)


def stream_ingest_weekly_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files: int = 1) -> DataFrame:
    """Streaming ingestion of weekly documents; resumes from its checkpoint below ``out_dir``."""
    out = out_dir or _own_dir(spark, "streams", "weekly_payloads", base_dir)
    return streams.ingest_weekly_stream(spark, read_stream(spark, base_dir, "weekly_payloads", max_files), out)


def stream_technical_indicators(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files: int = 1) -> DataFrame:
    """Indicators kept current over a stream of landed daily bars."""
    out = out_dir or _own_dir(spark, "streams", "technical_indicators", base_dir)
    return streams.indicators_stream(spark, read_stream(spark, base_dir, "daily_bars", max_files), out)


def stream_answer_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int = 1) -> DataFrame:
    """Analysis requests answered from stored forests as they arrive; resumes from its checkpoint below ``out_dir``."""
    out = out_dir or _own_dir(spark, "streams", "answer_requests", base_dir)
    return streams.answer_stream(spark, read_stream(spark, base_dir, "quote_requests", max_files), _nodes(spark, base_dir), _bars(spark, base_dir), out)
