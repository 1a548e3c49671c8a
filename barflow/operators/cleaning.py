"""Cleaning of landed daily bars into numbered series.

A landed bar row is one bar of one fetch; the same (symbol, date) arrives in
many overlapping fetches. Cleaning drops incomplete rows, removes exact
repeats and numbers each symbol's remaining rows by date, so that every later
window counts rows, not days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import all_present
from barflow.schemas import BAR_COLUMNS, NUMBER_COLUMNS, VALUE_COLUMNS

# Order of a symbol's rows: by date, and two differing rows of one date (a bar
# the vendor corrected) by their values.
SERIES_ORDER = ("date", "close", "open", "high", "low", "volume", "amount", "turnover")
SERIES_COLUMNS = ("symbol", "seq") + BAR_COLUMNS[1:]


def drop_incomplete(bars: DataFrame, subset: Iterable[str] = VALUE_COLUMNS) -> DataFrame:
    """Keep rows with a value in every column of ``subset``; NaN counts as missing.

    Infinities and any present text (empty, '-', padded) count as values.
    Repeated rows stay repeated.
    """
    return bars.where(all_present(list(subset), NUMBER_COLUMNS))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per distinct bar across all fetches, with its number of landed
    copies and the earliest fetch time. NULL equals NULL and NaN equals NaN."""
    return bars.groupBy(*BAR_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def number_series(bars: DataFrame, order: Iterable[str] = SERIES_ORDER) -> DataFrame:
    """Number each symbol's rows ``seq = 1..n`` in ``order``."""
    w = Window.partitionBy("symbol").orderBy(*order)
    return bars.withColumn("seq", F.row_number().over(w))


def clean_bars(bars: DataFrame, subset: Iterable[str] = VALUE_COLUMNS) -> DataFrame:
    """Cleaned, numbered daily series of every symbol.

    Drops incomplete rows, keeps one of each group of rows equal in all bar
    columns and numbers the rest by date. The de-duplication shuffles on all
    bar columns after a map-side partial aggregation, so a symbol that holds a
    large share of the landed rows is spread over many tasks; only its distinct
    bars, bounded by the trading calendar, meet in one window partition.
    """
    kept = drop_incomplete(bars, subset).select(*BAR_COLUMNS).distinct()
    return number_series(kept).select(*SERIES_COLUMNS)


def restrict_symbols(df: DataFrame, symbols) -> DataFrame:
    """Rows of the given symbols (matched exactly); all rows when ``symbols`` is None.

    A list becomes an ``isin`` filter that reaches the Parquet scan; a
    DataFrame with a ``symbol`` column becomes a left-semi join.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return df.where(F.col("symbol").isin(list(symbols)))


def history_range(bars: DataFrame, start: dt.date, as_of: dt.date, symbols=None) -> DataFrame:
    """Cleaned series of the chosen symbols over ``start <= date <= as_of``.

    The window is applied before cleaning, as a feed request would, so rows
    outside it never influence the result and ``seq`` restarts at 1.
    """
    window = restrict_symbols(bars, symbols).where(F.col("date").between(F.lit(start), F.lit(as_of)))
    return clean_bars(window)


_PRESENT_SQL = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in NUMBER_COLUMNS] + ["turnover IS NOT NULL"])

# Check SQL (DuckDB, tables as views): complete landed rows.
DROP_INCOMPLETE_SQL = f"SELECT * FROM daily_bars WHERE {_PRESENT_SQL}"

# Check SQL (DuckDB): distinct bars with their copies.
DISTINCT_BARS_SQL = """
SELECT symbol, date, open, close, low, high, volume, amount, turnover,
       count(*) AS copies, min(fetched_at) AS first_fetched_at
FROM daily_bars
GROUP BY ALL
"""

def clean_bars_sql(where: str = "TRUE") -> str:
    """Check SQL of cleaning applied to the landed rows that satisfy ``where``."""
    return f"""
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol
            ORDER BY date, close, open, high, low, volume, amount, turnover) AS INTEGER) AS seq,
       date, open, close, low, high, volume, amount, turnover
FROM (SELECT DISTINCT symbol, date, open, close, low, high, volume, amount, turnover
      FROM daily_bars WHERE ({where}) AND {_PRESENT_SQL})
"""


# Check SQL (DuckDB): cleaned, numbered series.
CLEAN_BARS_SQL = clean_bars_sql()
