"""Hold the weekly feed against the daily one, week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import all_present

VALUES = ("open", "close", "high", "low", "volume")
CLOSE_ENOUGH = 1e-9  # relative difference up to which two values agree


def standing_bars(bars: DataFrame) -> DataFrame:
    """The bar of every (symbol, date) that was fetched last, among those with all prices and a volume, and its week's Monday."""
    newest = F.struct("fetched_at", "fetch_id", -F.col("src_pos"))
    full = bars.where(all_present(VALUES, VALUES))
    won = full.groupBy("symbol", "date").agg(F.max_by(F.struct(*VALUES), newest).alias("bar"))
    return won.select("symbol", "date", F.trunc("date", "week").alias("week"), "bar.*")


def _whole(date: str) -> list[Column]:
    """One bar from several days."""
    return [F.count(date).alias("days"), F.min_by("daily.open", date).alias("daily_open"), F.max_by("daily.close", date).alias("daily_close"),
            F.max("daily.high").alias("daily_high"), F.min("daily.low").alias("daily_low"), F.sum("daily.volume").alias("daily_volume")]


def _equal(a: Column, b: Column) -> Column:
    return (a == b) | (F.abs(a - b) <= CLOSE_ENOUGH * F.least(F.abs(a), F.abs(b)))  # an infinity is near nothing else


def reconcile_feeds(weekly: DataFrame, daily: DataFrame) -> DataFrame:
    """Every weekly bar beside the daily bars from that week's Monday to its own date, taken together; and weeks without a weekly bar.

    ``status`` is 'agrees' or 'differs', 'no_daily' for a weekly bar without daily ones, and 'no_weekly' for a week that the
    weekly feed lacks, which is dated by its last daily bar. A week's bars meet by symbol and week, so a symbol with
    much history is spread over many tasks.
    """
    weekly, daily = standing_bars(weekly).alias("weekly"), standing_bars(daily).alias("daily")
    same = [F.col(f"weekly.{c}") == F.col(f"daily.{c}") for c in ("symbol", "week")]
    beside = weekly.join(daily, [*same, F.col("daily.date") <= F.col("weekly.date")], "left").groupBy("weekly.symbol", "weekly.date").agg(
        *(F.first(f"weekly.{c}").alias(c) for c in VALUES), *_whole("daily.date"))
    alone = daily.join(weekly, same, "left_anti").groupBy("symbol", "week").agg(F.max("daily.date").alias("date"), *_whole("daily.date"))
    agree = reduce(lambda a, b: a & b, [_equal(F.col(c), F.col(f"daily_{c}")) for c in VALUES])
    status = F.when(F.col("days") == 0, "no_daily").when(agree, "agrees").otherwise("differs")
    found = beside.withColumn("status", status).unionByName(alone.drop("week").withColumn("status", F.lit("no_weekly")), allowMissingColumns=True)
    return found.select("symbol", "date", *VALUES, "days", *(f"daily_{c}" for c in VALUES), "status")


def _standing_sql(table: str) -> str:
    present = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in VALUES)
    return f"""SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM {table} WHERE {present}
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC, src_pos) = 1"""


# Check SQL (DuckDB): the days of each weekly bar by a subquery, and the weeks that are left.
RECONCILE_FEEDS_SQL = f"""
WITH w AS ({_standing_sql("weekly_bars")}), d AS ({_standing_sql("daily_bars")}),
both_feeds AS (
  SELECT w.symbol, w.date, any_value(w.open) AS open, any_value(w.close) AS close, any_value(w.high) AS high, any_value(w.low) AS low,
         any_value(w.volume) AS volume, count(d.date) AS days, arg_min(d.open, d.date) AS daily_open, arg_max(d.close, d.date) AS daily_close,
         max(d.high) AS daily_high, min(d.low) AS daily_low, sum(d.volume) AS daily_volume
  FROM w LEFT JOIN d ON d.symbol = w.symbol AND d.date BETWEEN w.week AND w.date GROUP BY w.symbol, w.date)
SELECT symbol, date, open, close, high, low, volume, days, daily_open, daily_close, daily_high, daily_low, daily_volume,
       CASE WHEN days = 0 THEN 'no_daily'
            WHEN {" AND ".join(f"({c} = daily_{c} OR abs({c} - daily_{c}) <= 1e-9 * least(abs({c}), abs(daily_{c})))" for c in VALUES)} THEN 'agrees'
            ELSE 'differs' END AS status
FROM both_feeds
UNION ALL
SELECT symbol, max(date), NULL, NULL, NULL, NULL, NULL, count(*), arg_min(open, date), arg_max(close, date), max(high), min(low), sum(volume), 'no_weekly'
FROM d WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = d.symbol AND w.week = d.week) GROUP BY symbol, week"""
