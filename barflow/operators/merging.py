"""Two-source bars: the daily JSON feed (source rank 1) and the weekly text
feed (rank 2). The feeds order high and low differently, so they are always
aligned by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNION_COLUMNS = ("symbol", "date", "open", "close", "low", "high", "volume", "amount", "turnover",
                 "src_rank", "fetch_id", "fetched_at", "src_pos")
DAILY, WEEKLY = 1, 2


def union_sources(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Bag union by column name; weekly rows get NULL amount and turnover."""
    d = daily.withColumn("src_rank", F.lit(DAILY))
    w = weekly.withColumn("src_rank", F.lit(WEEKLY))
    return d.unionByName(w, allowMissingColumns=True).select(*UNION_COLUMNS)


def _priority():
    """Ordering key: source rank, then newest fetch, then larger fetch id, then feed order."""
    return F.struct(F.col("src_rank"), -F.unix_micros("fetched_at"), -F.col("fetch_id"), F.col("src_pos"))


def first_bar_per_date(union: DataFrame) -> DataFrame:
    """The single winning row of every (symbol, date), taken whole even with NULLs.

    A ``min_by`` aggregate rather than a ranked window, so partial aggregation
    runs before the shuffle and a hot symbol spreads over its dates.
    """
    row = F.struct(*[F.col(c) for c in UNION_COLUMNS])
    won = union.groupBy("symbol", "date").agg(F.min_by(row, _priority()).alias("r"))
    return won.select(*[F.col("r")[c].alias(c) for c in UNION_COLUMNS])


def number_by_date(df: DataFrame, *tie_order) -> DataFrame:
    """Number each symbol's rows ``seq = 1..k`` by date, then ``tie_order``.

    Rows are counted per (symbol, date) first; a running sum over the dates of
    a symbol, which the trading calendar bounds, gives each date's offset, and
    rows are ranked only within their own (symbol, date). A symbol holding a
    large share of the rows is thus never sorted in one task.
    """
    per_day = df.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("_k"))
    offsets = per_day.withColumn(
        "_off", F.sum("_k").over(Window.partitionBy("symbol").orderBy("date")) - F.col("_k")
    ).select("symbol", "date", "_off")
    within = F.row_number().over(Window.partitionBy("symbol", "date").orderBy(*tie_order))
    return (df.withColumn("_r", within).join(offsets, ["symbol", "date"])
            .withColumn("seq", (F.col("_off") + F.col("_r")).cast("int")).drop("_off", "_r"))


def merge_ties():
    """Order of rows within a (symbol, date): source, newest fetch, larger id, feed order."""
    return (F.col("src_rank"), F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("src_pos"))


def merge_sources(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """The daily feed wins a shared date; a symbol with one source passes
    through whole, repeats and NULLs included. Nothing is cleaned."""
    union = union_sources(daily, weekly)
    # Sources are compared over a symbol's dates, and rows are tagged by date, so a hot symbol's rows never meet.
    days = union.groupBy("symbol", "date").agg(F.min("src_rank").alias("_lo"), F.max("src_rank").alias("_hi"))
    whole = Window.partitionBy("symbol")
    ranks = days.select("symbol", "date", (F.min("_lo").over(whole) == F.max("_hi").over(whole)).alias("_single"))
    tagged = union.join(ranks, ["symbol", "date"])
    both = first_bar_per_date(tagged.where(~F.col("_single")).drop("_single"))
    single = tagged.where(F.col("_single")).drop("_single")
    merged = both.unionByName(single)
    return number_by_date(merged, *merge_ties()).select("symbol", "seq", *UNION_COLUMNS[1:])


_UNION_SQL = """
SELECT symbol, date, open, close, low, high, volume, amount, turnover, 1 AS src_rank, fetch_id, fetched_at, src_pos
FROM daily_bars
UNION ALL
SELECT symbol, date, open, close, low, high, volume, NULL, NULL, 2, fetch_id, fetched_at, src_pos
FROM weekly_bars"""

# Check SQL (DuckDB) of the source queries.
UNION_SOURCES_SQL = f"SELECT * FROM ({_UNION_SQL})"
FIRST_BAR_PER_DATE_SQL = f"""
SELECT symbol, date, open, close, low, high, volume, amount, turnover, src_rank, fetch_id, fetched_at, src_pos
FROM ({_UNION_SQL}) u
QUALIFY row_number() OVER (PARTITION BY symbol, date
        ORDER BY src_rank, fetched_at DESC, fetch_id DESC, src_pos) = 1"""
MERGE_SOURCES_SQL = f"""
WITH u AS ({_UNION_SQL}),
r AS (SELECT symbol, min(src_rank) = max(src_rank) AS single FROM u GROUP BY symbol),
m AS (
  SELECT u.* FROM u JOIN r USING (symbol) WHERE NOT r.single
  QUALIFY row_number() OVER (PARTITION BY symbol, date
          ORDER BY src_rank, fetched_at DESC, fetch_id DESC, src_pos) = 1
  UNION ALL
  SELECT u.* FROM u JOIN r USING (symbol) WHERE r.single)
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol
            ORDER BY date, src_rank, fetched_at DESC, fetch_id DESC, src_pos) AS INTEGER) AS seq,
       date, open, close, low, high, volume, amount, turnover, src_rank, fetch_id, fetched_at, src_pos
FROM m"""
