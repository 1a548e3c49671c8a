"""Histories seen as a whole: versions of bars, prices adjusted for splits, and the market day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import all_present
from barflow.operators.indicators import in_seq, indicators_sql, zone_column
from barflow.operators.cleaning import CLEAN_BARS_SQL
from barflow.operators.reports import percent_change
from barflow.schemas import NUMBER_COLUMNS, VALUE_COLUMNS

ROUNDING = 1e-9  # a close this near its average, relative to it, is not above it


def bar_versions(bars: DataFrame) -> DataFrame:
    """Each stretch of time in which a bar's values stood, from ``valid_from`` until ``valid_to``, NULL for the present one.

    At any moment the complete bar fetched last stands, of one moment that with the larger fetch_id, then the smaller
    src_pos. Fetches that repeat the standing values open no new version.
    """
    values = F.struct(*VALUE_COLUMNS)
    full = bars.where(all_present(list(VALUE_COLUMNS), NUMBER_COLUMNS))
    standing = full.groupBy("symbol", "date", "fetched_at").agg(F.max_by(values, F.struct("fetch_id", -F.col("src_pos"))).alias("bar"))
    in_time = Window.partitionBy("symbol", "date").orderBy("fetched_at")
    before = F.lag("bar").over(in_time)
    changed = standing.withColumn("changed", before.isNull() | (before != F.col("bar"))).where("changed")
    return changed.select("symbol", "date", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "bar.*")


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Prices of each document rescaled so that every close follows from the one before and the change that the feed states.

    ``bars`` are parsed rows with their ``change``. The last bar keeps its prices. Going back, the factor of a bar is that of the
    next one times the previous close it reckons with over the close delivered; where these are missing or not above 0 it stays.
    """
    order = (F.col("date"), F.col("src_pos").desc())
    document = Window.partitionBy("payload_id")
    back = document.orderBy(F.col("date").desc(), "src_pos")
    reckoned = F.col("close") - F.col("change")
    before = F.lag("close").over(document.orderBy(*order))
    step = F.when((before > 0) & (reckoned > 0), reckoned / before).otherwise(F.lit(1.0))
    stepped = bars.where(F.col("date").isNotNull()).withColumn("step", step)
    factor = F.coalesce(F.product("step").over(back.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return stepped.withColumn("factor", factor).select(
        "payload_id", "symbol", "src_pos", "date", "factor", *((F.col(c) * F.col("factor")).alias(c) for c in ("open", "close", "low", "high")))


def market_days(ind: DataFrame) -> DataFrame:
    """How the whole market stood on each date: symbols that rose and fell, their mean change, and how many are above their
    average, overbought or oversold. Of several bars of a symbol's date the last counts; ``ind`` has the technical indicators."""
    last = ind.withColumn("next", F.lead("date").over(in_seq())).where(F.col("next").isNull() | (F.col("next") != F.col("date")))
    rows = last.withColumn("before", F.lag("close").over(in_seq()))
    close, before, average = F.col("close"), F.col("before"), F.col("ma20")
    finite = (F.abs(close) < float("inf")) & (F.abs(before) < float("inf"))
    zone = zone_column(F.col("rsi"))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(close > before).alias("up"), F.count_if(close < before).alias("down"),
        F.count_if(close == before).alias("unchanged"), F.avg(F.when(finite, percent_change(close, before))).alias("mean_change"),
        F.count_if(close - average > ROUNDING * F.abs(average)).alias("above_ma20"), F.count_if(zone == "overbought").alias("overbought"), F.count_if(zone == "oversold").alias("oversold"))


# Check SQL (DuckDB): a version ends where the next fetch with other values begins.
BAR_VERSIONS_SQL = f"""
WITH s AS (SELECT * FROM daily_bars WHERE {" AND ".join(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in NUMBER_COLUMNS else "") for c in VALUE_COLUMNS)}
           QUALIFY row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY fetch_id DESC, src_pos) = 1),
c AS (SELECT *, lag(({", ".join(VALUE_COLUMNS)})) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS before FROM s),
v AS (SELECT * FROM c WHERE before IS NULL OR before <> ({", ".join(VALUE_COLUMNS)}))
SELECT symbol, date, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS valid_to, {", ".join(VALUE_COLUMNS)}
FROM v"""

# Check SQL (DuckDB): the last bar of each date beside that of the date before.
MARKET_DAYS_SQL = f"""
WITH ind AS ({indicators_sql(CLEAN_BARS_SQL)}),
d AS (SELECT * FROM ind QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS before FROM d)
SELECT date, count(*) AS symbols, count(*) FILTER (close > before) AS up, count(*) FILTER (close < before) AS down,
       count(*) FILTER (close = before) AS unchanged,
       avg((close / before - 1) * 100) FILTER (before <> 0 AND isfinite(close) AND isfinite(before)) AS mean_change,
       count(*) FILTER (close - ma20 > {ROUNDING} * abs(ma20)) AS above_ma20, count(*) FILTER (rsi > 70) AS overbought, count(*) FILTER (rsi < 30) AS oversold
FROM p GROUP BY date"""
