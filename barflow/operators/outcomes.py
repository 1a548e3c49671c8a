"""What a symbol's history lacks, and what followed its signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow import config as C
from barflow.functions.columns import all_present
from barflow.operators.cleaning import CLEAN_BARS_SQL
from barflow.operators.indicators import in_seq, with_crossovers, zone_column
from barflow.operators.reports import percent_change
from barflow.schemas import NUMBER_COLUMNS, VALUE_COLUMNS


def backfill_plan(bars: DataFrame) -> DataFrame:
    """Runs of trading sessions that each symbol lacks and the feed must be asked for again.

    A session is a date on which any symbol has a bar. From a symbol's first landed date on, a session without a
    complete bar is open; ``broken`` counts open ones that have an incomplete bar. Only the distinct dates of a
    symbol meet in one task, and the gaps between them are found without listing every open session.
    """
    days = bars.groupBy("symbol", "date").agg(F.max(all_present(list(VALUE_COLUMNS), NUMBER_COLUMNS)).alias("complete"))
    dates = days.select("date").distinct()
    sessions = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("no"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("total"))
    landed = days.join(sessions, "date")
    after_last = landed.groupBy("symbol").agg((F.max("total") + 1).cast("int").alias("no")).withColumn("complete", F.lit(True))
    marks = landed.select("symbol", "no", "complete").unionByName(after_last)
    marks = (marks.withColumn("first", F.min("no").over(Window.partitionBy("symbol")))
             .withColumn("seen", F.sum((~F.col("complete")).cast("bigint")).over(_by_number())))
    gaps = marks.where("complete").select(
        "symbol", "no", F.coalesce(F.lag("no").over(_by_number()), F.col("first") - 1).alias("before"),
        (F.col("seen") - F.coalesce(F.lag("seen").over(_by_number()), F.lit(0))).alias("broken"))
    starts = sessions.select((F.col("no") - 1).alias("before"), F.col("date").alias("start_date"))
    ends = sessions.select((F.col("no") + 1).alias("no"), F.col("date").alias("end_date"))
    return gaps.where("no > before + 1").join(starts, "before").join(ends, "no").select(
        "symbol", "start_date", "end_date", (F.col("no") - F.col("before") - 1).cast("bigint").alias("sessions"), "broken")


def _by_number():
    return Window.partitionBy("symbol").orderBy("no")


def _finite(c: Column) -> Column:
    return F.abs(c) < float("inf")  # NaN ranks above infinity


def signal_outcomes(ind: DataFrame, horizons=C.HORIZONS) -> DataFrame:
    """Percent changes of close some rows after each kind of signal, over all symbols together.

    Signals are MACD crossovers and entries into the overbought or oversold zone; 'any' stands for every row, so
    that signals can be held against no signal at all.
    """
    zone = zone_column(F.col("rsi"))
    entered = F.when((zone != "neutral") & ~zone.eqNullSafe(F.lag(zone).over(in_seq())), zone)
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(in_seq()).alias("later")) for h in horizons])
    marked = with_crossovers(ind).select(
        "close", F.array_compact(F.array(F.lit("any"), F.col("kind"), entered)).alias("signals"), ahead.alias("ahead"))
    rows = marked.select("close", "ahead", F.explode("signals").alias("signal")).select("close", "signal", F.inline("ahead"))
    changes = rows.where(_finite(F.col("close")) & _finite(F.col("later"))).withColumn(
        "change", percent_change(F.col("later"), F.col("close")))
    return changes.groupBy("signal", "horizon").agg(
        F.count("change").alias("n"), F.count_if(F.col("change") > 0).alias("ups"),
        F.avg("change").alias("mean_change")).where("n > 0")


# Check SQL (DuckDB): lists every open session and groups those that follow one another.
BACKFILL_PLAN_SQL = f"""
WITH s AS (SELECT date, row_number() OVER (ORDER BY date) AS no FROM (SELECT DISTINCT date FROM daily_bars)),
f AS (SELECT symbol, min(date) AS first FROM daily_bars GROUP BY symbol),
d AS (SELECT DISTINCT symbol, date FROM daily_bars),
c AS (SELECT DISTINCT symbol, date FROM ({CLEAN_BARS_SQL})),
o AS (SELECT f.symbol, s.date, s.no, d.date IS NOT NULL AS broken
      FROM f JOIN s ON s.date >= f.first
      LEFT JOIN d ON d.symbol = f.symbol AND d.date = s.date
      LEFT JOIN c ON c.symbol = f.symbol AND c.date = s.date WHERE c.date IS NULL)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS sessions,
       CAST(sum(CAST(broken AS INTEGER)) AS BIGINT) AS broken
FROM (SELECT *, no - row_number() OVER (PARTITION BY symbol ORDER BY no) AS run FROM o)
GROUP BY symbol, run"""
