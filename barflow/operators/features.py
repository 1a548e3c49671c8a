"""Scaler state, look-back samples, the chronological split and forecast seeds.

The scaler is fitted per symbol over the whole cleaned series (minimum and
maximum close); samples are windows of the previous L scaled closes with the
current scaled close as label. Windows count rows of the cleaned series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow import config as C


def _p():
    return Window.partitionBy("symbol")


def _w():
    return Window.partitionBy("symbol").orderBy("seq")


def span(lo: Column, hi: Column) -> Column:
    """Range of the scaler; a zero range is taken as 1, so a constant series maps to 0."""
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def close_range(series: DataFrame) -> DataFrame:
    """Minimum and maximum close and number of rows of every symbol's whole series."""
    return series.groupBy("symbol").agg(F.min("close").alias("lo"), F.max("close").alias("hi"),
                                        F.count(F.lit(1)).alias("n"))


def latest_bar(series: DataFrame) -> DataFrame:
    """Last row (largest seq) of every symbol: the current price and its date."""
    last = F.max_by(F.struct("seq", "date", "close"), "seq")
    return series.groupBy("symbol").agg(last.alias("b")).select("symbol", "b.seq", "b.date", "b.close")


def tail_dates(series: DataFrame, k: int) -> DataFrame:
    """The last ``k`` rows of each symbol, giving seq and date; k must be at least 1."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("seq")))
    return series.withColumn("_r", rank).where(F.col("_r") <= k).select("symbol", "seq", "date")


def with_scaled(series: DataFrame) -> DataFrame:
    """Append ``scaled = (close - lo) / (hi - lo)`` with the symbol's whole-series range."""
    lo, hi = F.min("close").over(_p()), F.max("close").over(_p())
    return series.withColumn("scaled", (F.col("close") - lo) / span(lo, hi))


def scale_close(series: DataFrame) -> DataFrame:
    return with_scaled(series).select("symbol", "seq", "date", "close", "scaled")


def unscale(z: Column, lo: Column, hi: Column) -> Column:
    """Inverse of the scaler: ``z * (hi - lo) + lo`` with the same zero-range rule."""
    return z * span(lo, hi) + lo


def lookback_samples(scaled: DataFrame, look_back: int = C.LOOK_BACK) -> DataFrame:
    """Samples ``sample_no = 1..n-L``: the previous L scaled closes, oldest first,
    as features and the row's own scaled close as label. One window pass on the
    symbol partitioning the scaler already created."""
    if look_back < 1:
        raise ValueError("look_back must be at least 1")
    feats = F.collect_list("scaled").over(_w().rowsBetween(-look_back, -1))
    return (scaled.withColumn("features", feats).where(F.col("seq") > look_back)
            .select("symbol", (F.col("seq") - look_back).alias("sample_no"), "date", "features",
                    F.col("scaled").alias("label")))


def split_column(sample_no: Column, m: Column, fraction: float = C.TRAIN_FRACTION) -> Column:
    """'train' for the first ``floor(fraction * m)`` samples, 'test' after."""
    return F.when(sample_no <= F.floor(m * F.lit(fraction)), "train").otherwise("test")


def with_split(samples: DataFrame, fraction: float = C.TRAIN_FRACTION) -> DataFrame:
    """Append ``m`` (samples of the symbol) and ``split`` in time order; never random."""
    m = F.count(F.lit(1)).over(_p()).cast("int")
    return samples.withColumn("m", m).withColumn("split", split_column(F.col("sample_no"), F.col("m"), fraction))


def chronological_split(samples: DataFrame) -> DataFrame:
    return with_split(samples.select("symbol", "sample_no", "date")).select(
        "symbol", "sample_no", "date", "m", "split")


def seed_window(scaled: DataFrame, look_back: int, mode: str = "default") -> DataFrame:
    """The window a forecast starts from, for symbols with at least L + 1 rows.

    ``default`` takes rows n-L..n-1, the features of the last sample, which
    omit the latest close; ``latest`` takes rows n-L+1..n.
    """
    if mode not in ("default", "latest"):
        raise ValueError("mode is 'default' or 'latest'")
    shift = 1 if mode == "default" else 0
    n = F.max("seq").over(_p())
    rows = (scaled.withColumn("_n", n).where(F.col("_n") >= look_back + 1)
            .where(F.col("seq").between(F.col("_n") - look_back + 1 - shift, F.col("_n") - shift)))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "scaled")))
    return (rows.groupBy("symbol").agg(ordered.alias("_w"))
            .select("symbol", F.col("_w")[0]["seq"].alias("first_seq"),
                    F.element_at("_w", -1)["seq"].alias("last_seq"),
                    F.transform("_w", lambda s: s["scaled"]).alias("features")))


def forecast_calendar(latest: DataFrame, horizon: int = C.YEAR_STEPS) -> DataFrame:
    """Steps 1..H dated the last bar's date plus ``step`` calendar days."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    steps = latest.select("symbol", "date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select("symbol", F.col("step").cast("int").alias("step"),
                        F.date_add("date", F.col("step").cast("int")).alias("date"))


# Check SQL (DuckDB) of the feature queries, over the cleaned series.
def _clean(body: str) -> str:
    from barflow.operators.cleaning import CLEAN_BARS_SQL
    return (f"WITH s AS ({CLEAN_BARS_SQL}),\n"
            "z AS (SELECT *, (close - min(close) OVER (PARTITION BY symbol)) /\n"
            "      CASE WHEN max(close) OVER (PARTITION BY symbol) = min(close) OVER (PARTITION BY symbol)\n"
            "           THEN 1e0 ELSE max(close) OVER (PARTITION BY symbol) - min(close) OVER (PARTITION BY symbol)\n"
            "      END AS scaled, max(seq) OVER (PARTITION BY symbol) AS n FROM s)\n" + body)


def lookback_samples_sql(look_back: int) -> str:
    return _clean(f"""
SELECT symbol, CAST(seq - {look_back} AS INTEGER) AS sample_no, date, features, label FROM (
  SELECT symbol, seq, date, scaled AS label,
         list(scaled) OVER (PARTITION BY symbol ORDER BY seq
                            ROWS BETWEEN {look_back} PRECEDING AND 1 PRECEDING) AS features
  FROM z) WHERE seq > {look_back}""")


def seed_window_sql(look_back: int, shift: int = 1) -> str:
    return _clean(f"""
SELECT symbol, CAST(min(seq) AS INTEGER) AS first_seq, CAST(max(seq) AS INTEGER) AS last_seq,
       list(scaled ORDER BY seq) AS features
FROM z WHERE n >= {look_back} + 1 AND seq BETWEEN n - {look_back} + 1 - {shift} AND n - {shift}
GROUP BY symbol""")


CLOSE_RANGE_SQL = _clean("SELECT symbol, min(close) AS lo, max(close) AS hi, count(*) AS n FROM s GROUP BY symbol")
LATEST_BAR_SQL = _clean("SELECT symbol, seq, date, close FROM z WHERE seq = n")
TAIL_DATES_SQL = _clean(f"SELECT symbol, seq, date FROM z WHERE seq > n - {C.SCREEN_BARS}")
SCALE_CLOSE_SQL = _clean("SELECT symbol, seq, date, close, scaled FROM z")
LOOKBACK_SAMPLES_SQL = lookback_samples_sql(C.LOOK_BACK)
CHRONOLOGICAL_SPLIT_SQL = _clean(f"""
SELECT symbol, sample_no, date, m, CASE WHEN sample_no <= floor(4 * m / 5) THEN 'train' ELSE 'test' END AS split
FROM (SELECT symbol, CAST(seq - {C.LOOK_BACK} AS INTEGER) AS sample_no, date,
             CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS m
      FROM z WHERE seq > {C.LOOK_BACK})""")
SEED_WINDOW_SQL = seed_window_sql(C.LOOK_BACK)
FORECAST_CALENDAR_SQL = _clean(f"""
SELECT symbol, CAST(step AS INTEGER) AS step, CAST(date + CAST(step AS INTEGER) AS DATE) AS date
FROM (SELECT symbol, date, unnest(generate_series(1, {C.YEAR_STEPS})) AS step FROM z WHERE seq = n)""")
