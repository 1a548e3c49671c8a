"""Technical indicators over cleaned series: moving averages, recursive EMAs,
MACD and its signal line, RSI from simple means, RSI zones and MACD crossovers.

Row-window indicators are native window functions on one window spec per
symbol ordered by ``seq``; they share one shuffle. The recursive averages run
in one grouped Arrow pass over the same partitioning, so no further exchange
is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow import config as C
from barflow.functions.ema import ema_kernel, resume_kernel
from barflow.operators.cleaning import SERIES_COLUMNS, SERIES_ORDER, restrict_symbols
from barflow.session import ship_package



def by_symbol():
    return Window.partitionBy("symbol")


def in_seq():
    return Window.partitionBy("symbol").orderBy("seq")


def _rows_mean(c: Column, k: int) -> Column:
    """Mean of the last ``k`` rows, current included; NULL on the first ``k - 1`` rows."""
    return F.when(F.col("seq") >= k, F.avg(c).over(in_seq().rowsBetween(1 - k, 0)))


def with_moving_averages(series: DataFrame, short: int = C.MA_SHORT, long: int = C.MA_LONG) -> DataFrame:
    return (series.withColumn(f"ma{short}", _rows_mean(F.col("close"), short))
                  .withColumn(f"ma{long}", _rows_mean(F.col("close"), long)))


def with_close_delta(series: DataFrame) -> DataFrame:
    """Close minus the previous row's close; NULL on row 1, whatever the date gap."""
    return series.withColumn("delta", F.col("close") - F.lag("close").over(in_seq()))


def with_average_gain_loss(series: DataFrame, period: int = C.RSI_PERIOD) -> DataFrame:
    """Simple ``period``-row means of rises and of falls; row 1's missing change counts as 0."""
    delta = F.col("_delta")
    gained = (series.withColumn("_delta", F.col("close") - F.lag("close").over(in_seq()))
              .withColumn("_gain", F.when((delta > 0) & ~F.isnan(delta), delta).otherwise(F.lit(0.0)))
              .withColumn("_loss", F.when((delta < 0) & ~F.isnan(delta), -delta).otherwise(F.lit(0.0))))
    return (gained.withColumn("avg_gain", _rows_mean(F.col("_gain"), period))
                  .withColumn("avg_loss", _rows_mean(F.col("_loss"), period))
                  .drop("_delta", "_gain", "_loss"))


def rsi_column(gain: Column, loss: Column) -> Column:
    """``100 - 100 / (1 + gain / loss)``; only rises give 100, a flat window NULL."""
    return (F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
             .when(gain > 0, F.lit(100.0)))


def with_rsi(series: DataFrame, period: int = C.RSI_PERIOD) -> DataFrame:
    return (with_average_gain_loss(series, period)
            .withColumn("rsi", rsi_column(F.col("avg_gain"), F.col("avg_loss")))
            .drop("avg_gain", "avg_loss"))


def with_emas(series: DataFrame, keep=("ema12", "ema26", "macd", "signal"),
              fast: int = C.EMA_FAST, slow: int = C.EMA_SLOW, signal: int = C.EMA_SIGNAL) -> DataFrame:
    """Append recursive averages with one grouped pass per symbol.

    ``keep`` names the columns to add among ``ema<fast>``, ``ema<slow>``,
    ``macd`` and ``signal``.
    """
    ship_package(series.sparkSession)
    fields = list(series.schema.fields) + [T.StructField(n, T.DoubleType(), True) for n in keep]
    return series.groupBy("symbol").applyInPandas(
        ema_kernel(fast, slow, signal, tuple(keep)), T.StructType(fields))


INDICATOR_COLUMNS = ("symbol", "seq", "date", "open", "close", "low", "high", "volume", "amount",
                     "turnover", "ma5", "ma20", "macd", "signal", "rsi")


def technical_indicators(series: DataFrame) -> DataFrame:
    """Every cleaned bar with MA5, MA20, MACD, signal and RSI appended."""
    native = with_rsi(with_moving_averages(series))
    return with_emas(native, keep=("macd", "signal")).select(*INDICATOR_COLUMNS)


# What the indicators add to a bar, and the recursive averages from which a series goes on.
STATE_COLUMNS = ("seq", "ma5", "ma20", "macd", "signal", "rsi", "ema12", "ema26")


def revised_indicators(bars: DataFrame) -> DataFrame:
    """Indicators of the rows that new bars change, with ``ema12`` and ``ema26``.

    ``bars`` holds all distinct complete bars of the symbols concerned, and in
    ``stored`` the STATE_COLUMNS last computed for each of them, NULL for a new
    bar. A new bar changes its own row and every later one of its symbol. Row
    windows see the rows just before the first changed one, and the recursive
    averages go on from its predecessor's, so the values equal those of
    ``technical_indicators`` over the whole series.
    """
    ship_package(bars.sparkSession)
    order = by_symbol().orderBy(*SERIES_ORDER)
    new = F.col("stored").isNull()
    near = (bars.withColumn("changed", F.max(new).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_near", F.max(new).over(order.rowsBetween(Window.unboundedPreceding, C.MA_LONG)))
            .withColumn("seq", F.row_number().over(order)).where("_near")
            .select(*SERIES_COLUMNS, "changed", "stored.ema12", "stored.ema26", "stored.signal"))
    native = with_rsi(with_moving_averages(near))
    fields = [f for f in native.schema.fields if f.name != "changed"] + [T.StructField("macd", T.DoubleType())]
    kernel = resume_kernel(C.EMA_FAST, C.EMA_SLOW, C.EMA_SIGNAL)
    return native.groupBy("symbol").applyInPandas(kernel, T.StructType(fields)).select(*INDICATOR_COLUMNS, "ema12", "ema26")


def moving_averages(series: DataFrame) -> DataFrame:
    return with_moving_averages(series).select("symbol", "seq", "date", "close", "ma5", "ma20")


def ema(series: DataFrame) -> DataFrame:
    return with_emas(series.select("symbol", "seq", "date", "close"), keep=("ema12", "ema26"))


def macd(series: DataFrame) -> DataFrame:
    return with_emas(series.select("symbol", "seq", "date", "close"),
                     keep=("macd", "signal")).drop("close")


def close_delta(series: DataFrame) -> DataFrame:
    return with_close_delta(series).select("symbol", "seq", "date", "close", "delta")


def average_gain_loss(series: DataFrame) -> DataFrame:
    return with_average_gain_loss(series).select("symbol", "seq", "date", "avg_gain", "avg_loss")


def rsi(series: DataFrame) -> DataFrame:
    return with_rsi(series).select("symbol", "seq", "date", "rsi")


def zone_column(r: Column) -> Column:
    """'overbought' above 70, 'oversold' below 30, 'neutral' between, NULL for NULL."""
    return (F.when(r > C.RSI_OVERBOUGHT, "overbought").when(r < C.RSI_OVERSOLD, "oversold")
             .when(r.isNotNull(), "neutral"))


def rsi_zones(series: DataFrame) -> DataFrame:
    return with_rsi(series).select("symbol", "seq", "date", "rsi", zone_column(F.col("rsi")).alias("zone"))


def with_crossovers(ind: DataFrame) -> DataFrame:
    """Mark rows where MACD crosses its signal line: ``kind`` is 'bullish',
    'bearish' or NULL, with ``d = macd - signal`` against the previous row."""
    d = F.col("macd") - F.col("signal")
    prev = F.lag(d).over(in_seq())
    kind = F.when((d > 0) & (prev <= 0), "bullish").when((d < 0) & (prev >= 0), "bearish")
    return ind.withColumn("kind", kind)


def macd_crossovers(series: DataFrame) -> DataFrame:
    crossed = with_crossovers(macd(series))
    return crossed.where(F.col("kind").isNotNull()).select("symbol", "seq", "date", "kind", "macd", "signal")


PANELS = (("price", "close"), ("price", "ma5"), ("price", "ma20"),
          ("macd", "macd"), ("macd", "signal"), ("rsi", "rsi"))


def indicator_panels(ind: DataFrame) -> DataFrame:
    """Long-form chart series: six rows per bar, warm-up NULLs kept."""
    long = ind.unpivot(["symbol", "seq", "date"], [s for _, s in PANELS], "series", "value")
    panel = F.when(F.col("series").isin("close", "ma5", "ma20"), "price") \
             .when(F.col("series").isin("macd", "signal"), "macd").otherwise("rsi")
    return long.select("symbol", "seq", "date", panel.alias("panel"), "series", "value")


def indicators_in_range(ind: DataFrame, start: dt.date, end: dt.date, symbols=None) -> DataFrame:
    """Indicator rows of a display window. The symbol filter may reach the scan,
    but the date window is applied only after the whole history was used."""
    cols = ["symbol", "seq", "date", "close", "ma5", "ma20", "macd", "signal", "rsi"]
    return restrict_symbols(ind, symbols).where(F.col("date").between(F.lit(start), F.lit(end))).select(*cols)


def latest_signals(ind: DataFrame) -> DataFrame:
    """Last row of every symbol with its zone and the most recent crossover.

    One window pass over the indicator rows: the last crossover is the last
    non-NULL crossover of the whole partition, so no self-join re-runs the
    indicator pipeline.
    """
    whole = by_symbol().orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    crossed = F.when(F.col("kind").isNotNull(), F.struct("kind", "date"))
    marked = (with_crossovers(ind).withColumn("n", F.max("seq").over(by_symbol()))
              .withColumn("c", F.last(crossed, ignorenulls=True).over(whole)))
    return (marked.where(F.col("seq") == F.col("n"))
            .select("symbol", "seq", "date", "close", "ma5", "ma20", "macd", "signal", "rsi",
                    zone_column(F.col("rsi")).alias("zone"),
                    F.col("c.kind").alias("last_cross_kind"), F.col("c.date").alias("last_cross_date")))


def crossover_screen(ind: DataFrame, k: int = C.SCREEN_BARS) -> DataFrame:
    """Crossovers within each symbol's last ``k`` bars, with the RSI zone of that bar."""
    if k < 1:
        raise ValueError("k must be at least 1")
    marked = with_crossovers(ind).withColumn("n", F.max("seq").over(by_symbol()))
    return (marked.where(F.col("kind").isNotNull() & (F.col("seq") > F.col("n") - k))
            .select("symbol", "seq", "date", "kind", "rsi", zone_column(F.col("rsi")).alias("zone")))


def rsi_zone_days(zones: DataFrame) -> DataFrame:
    """Bars per symbol and zone, with the first and last date in that zone."""
    return (zones.where(F.col("zone").isNotNull()).groupBy("symbol", "zone")
            .agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def indicators_sql(series_sql: str) -> str:
    """Check SQL (DuckDB) of the technical indicators over the series that
    ``series_sql`` selects. The recursive averages are a recursive CTE that
    walks each series one row per level."""
    a12, a26, a9 = "2e0/13", "2e0/27", "2e0/10"
    return f"""
WITH RECURSIVE s AS ({series_sql}),
w AS (
  SELECT *,
    CASE WHEN seq >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq
         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
    CASE WHEN seq >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq
         ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
    close - lag(close) OVER (PARTITION BY symbol ORDER BY seq) AS delta
  FROM s),
g AS (
  SELECT *,
    CASE WHEN seq >= 14 THEN avg(CASE WHEN delta > 0 THEN delta ELSE 0e0 END)
         OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS avg_gain,
    CASE WHEN seq >= 14 THEN avg(CASE WHEN delta < 0 THEN -delta ELSE 0e0 END)
         OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS avg_loss
  FROM w),
e(symbol, seq, ema12, ema26, macd, signal) AS (
  SELECT symbol, seq, close, close, 0e0, 0e0 FROM s WHERE seq = 1
  UNION ALL
  SELECT symbol, seq, ema12, ema26, ema12 - ema26,
         CASE WHEN ema12 - ema26 = psignal THEN psignal
              ELSE (1 - {a9}) * psignal + {a9} * (ema12 - ema26) END
  FROM (SELECT s.symbol, s.seq,
               CASE WHEN s.close = e.ema12 THEN e.ema12 ELSE (1 - {a12}) * e.ema12 + {a12} * s.close END AS ema12,
               CASE WHEN s.close = e.ema26 THEN e.ema26 ELSE (1 - {a26}) * e.ema26 + {a26} * s.close END AS ema26,
               e.signal AS psignal
        FROM e JOIN s ON s.symbol = e.symbol AND s.seq = e.seq + 1))
SELECT g.symbol, g.seq, g.date, g.open, g.close, g.low, g.high, g.volume, g.amount, g.turnover,
       g.ma5, g.ma20, e.macd, e.signal,
       CASE WHEN g.avg_loss > 0 THEN 100e0 - 100e0 / (1e0 + g.avg_gain / g.avg_loss)
            WHEN g.avg_gain > 0 THEN 100e0 END AS rsi,
       e.ema12, e.ema26, g.delta, g.avg_gain, g.avg_loss
FROM g JOIN e USING (symbol, seq)
"""


def _ind_sql(body: str) -> str:
    from barflow.operators.cleaning import CLEAN_BARS_SQL
    return f"WITH ind AS ({indicators_sql(CLEAN_BARS_SQL)})\n{body}"


_ZONE_SQL = ("CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' "
             "WHEN rsi IS NOT NULL THEN 'neutral' END")
_KIND_SQL = """CASE WHEN macd - signal > 0 AND lag(macd - signal) OVER (PARTITION BY symbol ORDER BY seq) <= 0 THEN 'bullish'
     WHEN macd - signal < 0 AND lag(macd - signal) OVER (PARTITION BY symbol ORDER BY seq) >= 0 THEN 'bearish' END"""

# Check SQL (DuckDB) of each indicator query.
TECHNICAL_INDICATORS_SQL = _ind_sql(
    "SELECT symbol, seq, date, open, close, low, high, volume, amount, turnover, ma5, ma20, macd, signal, rsi FROM ind")
MOVING_AVERAGES_SQL = _ind_sql("SELECT symbol, seq, date, close, ma5, ma20 FROM ind")
EMA_SQL = _ind_sql("SELECT symbol, seq, date, close, ema12, ema26 FROM ind")
MACD_SQL = _ind_sql("SELECT symbol, seq, date, macd, signal FROM ind")
CLOSE_DELTA_SQL = _ind_sql("SELECT symbol, seq, date, close, delta FROM ind")
AVERAGE_GAIN_LOSS_SQL = _ind_sql("SELECT symbol, seq, date, avg_gain, avg_loss FROM ind")
RSI_SQL = _ind_sql("SELECT symbol, seq, date, rsi FROM ind")
RSI_ZONES_SQL = _ind_sql(f"SELECT symbol, seq, date, rsi, {_ZONE_SQL} AS zone FROM ind")
RSI_ZONE_DAYS_SQL = _ind_sql(f"""
SELECT symbol, zone, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM (SELECT symbol, date, {_ZONE_SQL} AS zone FROM ind) WHERE zone IS NOT NULL GROUP BY ALL""")
MACD_CROSSOVERS_SQL = _ind_sql(f"""
SELECT symbol, seq, date, kind, macd, signal
FROM (SELECT *, {_KIND_SQL} AS kind FROM ind) WHERE kind IS NOT NULL""")
INDICATOR_PANELS_SQL = _ind_sql("\nUNION ALL\n".join(
    f"SELECT symbol, seq, date, '{p}' AS panel, '{c}' AS series, {c} AS value FROM ind" for p, c in PANELS))
INDICATORS_IN_RANGE_SQL = _ind_sql("""
SELECT symbol, seq, date, close, ma5, ma20, macd, signal, rsi FROM ind
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'""")
LATEST_SIGNALS_SQL = _ind_sql(f"""
, marked AS (SELECT *, {_KIND_SQL} AS kind, max(seq) OVER (PARTITION BY symbol) AS n FROM ind),
last_cross AS (SELECT symbol, arg_max(kind, seq) AS last_cross_kind, arg_max(date, seq) AS last_cross_date
               FROM marked WHERE kind IS NOT NULL GROUP BY symbol)
SELECT m.symbol, m.seq, m.date, m.close, m.ma5, m.ma20, m.macd, m.signal, m.rsi,
       CASE WHEN m.rsi > 70 THEN 'overbought' WHEN m.rsi < 30 THEN 'oversold'
            WHEN m.rsi IS NOT NULL THEN 'neutral' END AS zone,
       c.last_cross_kind, c.last_cross_date
FROM marked m LEFT JOIN last_cross c USING (symbol) WHERE m.seq = m.n""")
CROSSOVER_SCREEN_SQL = _ind_sql(f"""
SELECT symbol, seq, date, kind, rsi, {_ZONE_SQL} AS zone
FROM (SELECT *, {_KIND_SQL} AS kind, max(seq) OVER (PARTITION BY symbol) AS n FROM ind)
WHERE kind IS NOT NULL AND seq > n - 5""")
