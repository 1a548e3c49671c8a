"""Quality of texts: countable rules, and perplexity under letter models of all or of trusted text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.kneser_ney import count, fit, surprise, train
from barflow.llm.texts import SEPARATOR, buffer, mix, span_hashes, words
from barflow.session import fresh_path

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SENT_IDS = 10_000_000  # ids of trusted documents that are sent to all tasks at most
FOLDS = 2  # parts of the documents that are read under models of each other
QUARTERS = 4  # parts of the documents that are each read under a model of all the others
PARTS = 64  # keys over which the texts of one language are spread in joins


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text: words, letters in them, symbols, repeated lines, and words in repeated groups of three."""
    data, offsets = buffer(column)
    starts, ends, per_text = words(data, offsets)
    n, n_words = len(offsets) - 1, np.diff(per_text)

    def per_byte(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    # Lines with a word, by the text they are in.
    feed = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], feed + 1])).astype(np.int64)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))[:len(line_start)]
    line_end = line_end - (data[line_end - 1] == 10)
    text = np.searchsorted(offsets, line_start, "right") - 1
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    hashes = mix(span_hashes(data, line_start, line_end) ^ mix(text.astype(np.uint64)))[filled]
    _, first = np.unique(hashes, return_index=True)
    lines = np.bincount(text[filled], minlength=n) - np.bincount(text[filled][first], minlength=n)

    # Three words on end, within one text.
    word = span_hashes(data, starts, ends)
    of = np.repeat(np.arange(n), n_words)
    repeated = np.zeros(len(word) + 1, np.int64)
    if len(word) > 2:
        window = mix(mix(mix(word[:-2] ^ mix(of[:-2].astype(np.uint64))) + word[1:-1]) + word[2:])
        at = np.flatnonzero(of[:-2] == of[2:])
        _, which, count = np.unique(window[at], return_inverse=True, return_counts=True)
        again = at[count[which] > 1]
        for k in range(3):
            repeated[again + k] = 1
    return {"n_words": n_words, "word_chars": per_byte(((data & 0xC0) != 0x80) & ~SEPARATOR[data]), "n_symbols": per_byte(SYMBOLS[data]),
            "n_dup_lines": lines, "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(repeated)])[per_text])}


def _with_language(scored: DataFrame, found: DataFrame) -> DataFrame:
    """Add the columns of ``found``, one row a language, to all texts; most may share one language, so it is spread."""
    parts = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    spread = scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    return spread.join(parts, ["lang", "part"], "left").drop("part")


def judged(scored: DataFrame, usual, reach: float) -> DataFrame:
    """Add ``oddness`` and the band of each language, ``low`` to ``high``; ``scored`` has doc_id, lang, bits and letters.

    Oddness is how far a text's bits a letter lie from its language's median, times the root of its letters,
    as means of few letters scatter more. The rows that ``usual`` selects give median and quartiles; a band ends
    ``reach`` quartile distances beyond the quartiles. Without such rows in a language its band is NULL.
    """
    scored = scored.withColumn("rate", F.expr("bits / nullif(letters, 0)"))
    middle = scored.where(usual).groupBy("lang").agg(F.percentile_approx("rate", 0.5, 10_000).alias("middle"))
    scored = _with_language(scored, middle).withColumn("oddness", (F.col("rate") - F.col("middle")) * F.sqrt("letters"))
    quartiles = F.percentile_approx("oddness", [0.25, 0.75], 10_000)
    wide = reach * (F.col("q")[1] - F.col("q")[0])
    band = scored.where(usual).groupBy("lang").agg(quartiles.alias("q")).select(
        "lang", (F.col("q")[0] - wide).alias("low"), (F.col("q")[1] + wide).alias("high"))
    return _with_language(scored, band)


def perplexity_rules(docs: DataFrame, reach: float = 2.0) -> DataFrame:
    """doc_id, counts of each text, base_failed, perplexity, and the verdict ``kept``.

    A text fails the countable rules with fewer than 50 words, or with over half of its words in repeated
    groups of three. A letter model gives perplexities, and each language has a band of usual
    ones from the texts that pass the rules. Texts outside it, unusually regular or unusually odd, go. The model reads on from
    word to word, so the order of words counts. A hash of their ids deals the documents into quarters, and each is read under a
    model of the other three, as a model that has learned a junk text finds it regular. Every text is counted once.

    Reads doc_id, text and lang. NULL and empty texts fail for want of words. Documents without a language
    form one of their own. Repeated rows each get a row and count as often as they occur.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "perplexity")
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    own = F.pmod(F.xxhash64("doc_id"), F.lit(QUARTERS))
    for k in range(QUARTERS):
        count(texts.where(own == k)).write.parquet(f"{path}/counts/quarter={k}")
    counts = spark.read.parquet(f"{path}/counts")
    for k in range(QUARTERS):
        model = fit(counts.where(F.col("quarter") != k).groupBy("gram").agg(F.sum("n").alias("n")))
        surprise(texts.where(own == k), model, text_counts).write.parquet(f"{path}/scored/{k}")
    few, repeated = F.col("n_words") < MIN_WORDS, 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    scored = judged(spark.read.parquet(*(f"{path}/scored/{k}" for k in range(QUARTERS))).withColumn("base_failed", few | repeated), ~F.col("base_failed"), reach)
    within = F.coalesce(F.col("oddness").between(F.col("low"), F.col("high")), F.lit(True))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & within).alias("kept"), F.pow(F.lit(2.0), "rate").alias("perplexity"))


def trusted_text_classifier(docs: DataFrame, labels: DataFrame, reach: float = 3.0, sent_ids: int = SENT_IDS) -> DataFrame:
    """doc_id, lang, perplexity under a model of trusted text, and ``accepted``.

    Trusted documents have quality 1 in ``labels`` (doc_id, quality). A hash of their ids deals all documents into folds, and a
    document is read under a model of the trusted documents in the other folds, as texts that a model has learned look too
    regular. So every trusted document teaches a model, and the quartiles of the perplexities of all of them set each language's
    threshold. Texts above it are rejected. How words follow each other counts, so common words repeated without end read
    unlike trusted text.

    Up to ``sent_ids`` ids of trusted documents are sent to all tasks, so that no text has to move to meet them; more are
    joined by a shuffle. The verdicts are the same.

    Reads doc_id, text and lang. Texts without words are accepted, as are languages without trusted
    documents. Documents without a language form one of their own. Repeated rows each get a row.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "trusted_text")
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    for fold in range(FOLDS):
        own = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == fold
        learned = trusted.where(~own)
        learned = F.broadcast(learned) if learned.count() <= sent_ids else learned.hint("merge")
        model = train(docs.select("doc_id", "text").join(learned, "doc_id", "left_semi"), joined=True)
        surprise(texts.where(own), model).write.parquet(f"{path}/fold{fold}")
    scored = spark.read.parquet(*(f"{path}/fold{fold}" for fold in range(FOLDS))).join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    accepted = F.coalesce(F.col("oddness") <= F.col("high"), F.lit(True))
    return judged(scored, F.col("trusted"), reach).select("doc_id", "lang", F.pow(F.lit(2.0), "rate").alias("perplexity"), accepted.alias("accepted"))
