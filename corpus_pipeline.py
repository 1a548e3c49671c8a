"""Clean a corpus for training: from the ``documents`` table to packed token sequences.

Each stage takes (spark, docs, base_dir) and returns what it keeps. ``run`` writes every stage's result to the
shared folder and reads it again, so a stage is never computed twice and lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import jobs, packing, quality, simhash, suffixes, toxicity
from barflow.session import fresh_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among ``ids``, in the same columns."""
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents that read unlike the trusted ones of their language."""
    verdicts = quality.trusted_text_classifier(docs, jobs.table(spark, base_dir, "labels"))
    return _without(docs, verdicts.where(~F.col("accepted")).select("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents whose insults and threats make them more likely toxic than not."""
    labels = jobs.table(spark, base_dir, "labels").where(~jobs.held_out())
    scores = toxicity.toxicity(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return _without(docs, scores.where("score >= 0.5").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text over 100 bytes; a character cut in part goes whole."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    left = suffixes.remove_repeats(packed, characters=True).select("doc_id", F.col("kept").cast("string").alias("text"), *(["others.*"] if others else []))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of what is left, cut into sequences of 2,048."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = jobs.table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
