"""Mix sources to target weights: each source repeats or thins its documents until its share of all words fits.

Words are summed for each source, and a source's rate is its target over its words. A document is taken
floor(rate) times, and once more with a chance equal to the rest, drawn by a hash of its id. One draw may land
far from the target where a source has few or very long documents, so each source uses that one of several
seeds whose draw comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import fresh_path

WEIGHTS = (5, 2, 1)
MOST = 3  # times that a source may be repeated
SEEDS = 32
_SPACE = r"\x09-\x0D\x20"


def word_count(text: Column) -> Column:
    """Number of words of a text, which white space separates; NULL has none."""
    marks = F.regexp_replace(text, f"[{_SPACE}]*+[^{_SPACE}]++(?:[{_SPACE}]++\\z)?+", "a")
    return F.when(text.rlike(f"[^{_SPACE}]"), F.length(marks)).otherwise(0).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add ``target``, the words that the mix takes of each source; ``sources`` has source and source_size.

    Sources in the order of their names, NULL last, have the given weights in turn, and targets in proportion to them.
    They add up to all words. No target exceeds ``most`` times its source; what is above is shared by weight among the others.
    """
    # One row a source passes through these windows.
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    sources = sources.withColumn("weight", weight)
    whole = Window.partitionBy()
    # Sources that reach their limit first come first. Each then takes its limit, which raises the level of the rest.
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)

    def left(column: str) -> Column:
        return F.sum(column).over(whole) - F.coalesce(F.sum(column).over(before), F.lit(0))

    limits = sources.withColumn("limit", most * F.col("source_size"))
    open_words = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = limits.withColumn("level", open_words / left("weight"))
    share = F.col("weight") * F.max("level").over(whole)
    return level.withColumn("target", F.least(F.col("limit").cast("double"), share)).drop("weight", "limit", "level")


def _drawn(doc_id: Column, seed: Column, chance: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(2.0**53) < chance


def _source_key(source: Column) -> Column:
    """A join key that also matches rows without a source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix_rates(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """One row a source: its key, source_size, target, rate and the seed of its draws. Reads doc_id, text and source."""
    spark = docs.sparkSession
    path = fresh_path(spark, "mixing")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(0.0))
    targets.select(_source_key(F.col("source")).alias("key"), "source_size", "target", rate.alias("rate")).write.parquet(f"{path}/rates")
    rates = spark.read.parquet(f"{path}/rates")
    chance = F.col("rate") - F.floor("rate")
    drawn = [F.coalesce(F.sum(F.when(_drawn(F.col("doc_id"), F.lit(s), chance), F.col("size"))), F.lit(0)) for s in range(SEEDS)]
    wanted = F.first(chance * F.col("source_size"))
    missed = F.array_min(F.array(*(F.struct(F.abs(words - wanted).alias("by"), F.lit(s).alias("seed")) for s, words in enumerate(drawn))))
    seeds = sizes.withColumn("key", _source_key(F.col("source"))).join(rates, "key").groupBy("key").agg(missed["seed"].alias("seed"))
    rates.join(seeds, "key").write.parquet(f"{path}/seeded")
    return spark.read.parquet(f"{path}/seeded")


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """All rows and columns of ``docs``, and ``mix``: size, source_size, target and copies, how often the mix takes the row.

    Reads doc_id, text and source; sizes are words. The same rows give the same mix again. Rows with one id, NULL
    included, are drawn alike. Documents without words and sources without words are taken as any other, at no cost,
    or not at all. An empty table stays empty. A column named ``mix`` is replaced.
    """
    # Spark broadcasts the table of sources while its files are small, and else splits a frequent source's rows.
    rates = mix_rates(docs, weights, most).select(F.col("key").alias("_key"), F.struct("source_size", "target", "rate", "seed").alias("_rate"))
    chance = F.col("_rate.rate") - F.floor("_rate.rate")
    copies = (F.floor("_rate.rate") + _drawn(F.col("doc_id"), F.col("_rate.seed"), chance).cast("long")).alias("copies")
    rows = docs.drop("mix").withColumn("_key", _source_key(F.col("source"))).join(rates, "_key")
    mix = F.struct(word_count(F.col("text")).alias("size"), F.col("_rate.source_size"), F.col("_rate.target"), copies)
    return rows.withColumn("mix", mix).drop("_key", "_rate")


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    mixed = with_copies(docs, weights, most).where("mix.copies > 0")
    return mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).drop("mix")
