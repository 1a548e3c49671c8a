"""Phrases whose words stand together more often than apart, found by dynamic itemset counting.

The texts are coded once, as hashes of their words, and dealt into a few shards that are scanned in turn. Counting
starts with single words. As soon as both parts of a longer phrase, without its last and without its first word, have been
seen often enough, that phrase is counted too, from the next shard on, until it has passed one full cycle of all
shards. So lengths overlap, and no pass over all texts is needed for each.

These counts live in hashed counters of fixed number, whose bits (often enough or not) are all that tasks have to know.
Phrases that share a counter can only be counted too early, never too late. One last pass counts the phrases with a full
counter exactly, as texts, and the scores are plain arithmetic on those counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.lookups import BLOCK_BYTES
from barflow.llm.texts import buffer, mix, ragged, slices, span_hashes
from barflow.session import fresh_path, ship_package

SHARDS = 4
BITS = 26  # two to this power counters, whose bits every task gets: 8 MB
SEGMENTS = 64  # parts in which the counters are summed
SALTS = 64
BLANK, MARK = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (b" \t", b".,;:!?\n\v\f\r"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a block of texts, in lower case, with hashes that differ between languages."""

    def __init__(self, block: pa.RecordBatch):
        data, offsets = buffer(block.column("text"))
        self.data = LOWER[data]
        solid = ~(BLANK | MARK)[self.data]
        edge = np.zeros(len(data) + 1, bool)  # where texts begin
        edge[offsets] = True
        self.starts = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])))
        self.ends = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        self.lang = np.array(block.column("lang").fill_null("und").to_pylist() or [""], object)
        own = mix(np.array([zlib.crc32(x.encode()) for x in self.lang], np.uint64) + np.uint64(1))
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) ^ own[self.row])
        marks = np.append(0, np.cumsum(MARK[self.data]))[self.starts]
        self.new = np.append(True, (np.diff(marks) > 0) | (np.diff(self.row) > 0))[:len(marks)]  # first words of pieces

    def codes(self) -> np.ndarray:
        """Hashes of 32 bits, with a 0 before each piece."""
        at = np.arange(len(self.new)) + np.cumsum(self.new)
        out = np.zeros(len(self.new) + int(self.new.sum()), np.uint32)
        out[at] = np.maximum(self.hashes >> np.uint64(32), 1)
        return out

    def texts(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """Phrases from their first words and numbers of words, with one space between words."""
        size = self.ends - self.starts
        place = np.cumsum(size + 1) - size - 1
        joined = np.full(int((size + 1).sum()), 32, np.uint8)
        joined[ragged(place, size)] = self.data[ragged(self.starts, size)]
        last = first + words - 1
        length = place[last] + size[last] - place[first]
        raw = joined[ragged(place[first], length)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, np.cumsum(length)).astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())


def _phrases(codes: np.ndarray, most: int):
    """For each length the hash of the phrase that starts at every place, and whether there is one."""
    hashes, there = mix(codes.astype(np.uint64)), codes > 0
    yield hashes, there
    for k in range(2, most + 1):
        hashes = mix(hashes[:-1] * _STEP + codes[k - 1:] + np.uint64(k))
        there = there[:-1] & there[1:]
        yield hashes, there


def _bit(bits: np.ndarray, hashes: np.ndarray, power: int) -> np.ndarray:
    at = hashes >> np.uint64(64 - power)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pack(slots: np.ndarray, counts: np.ndarray) -> bytes:
    raw = np.diff(slots, prepend=slots[:1]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(slots[:1].astype("<u4").tobytes() + raw + counts.astype("<u2").tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n = (len(raw) - 4) // 6
    steps = np.ascontiguousarray(raw[4:4 + 4 * n].reshape(4, n).T).view("<u4").reshape(-1)
    return int(raw[:4].view("<u4")[0]) + np.cumsum(steps, dtype=np.int64), raw[4 + 4 * n:].view("<u2")


def frequent_bits(docs: DataFrame, least: int, most_words: int, shards: int = SHARDS, power: int = BITS) -> np.ndarray:
    """One bit for every hashed counter: whether the phrases of up to ``most_words`` words in it occur ``least`` times or more."""
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "collocations")

    def code(batches):
        number = TaskContext.get().partitionId()
        for i, block in enumerate(b for batch in batches for b in slices([batch], limit=BLOCK_BYTES)):
            yield pa.RecordBatch.from_arrays([pa.array([(number + i) % shards], pa.int32()), pa.array([Words(block).codes().tobytes()], pa.binary())], ["shard", "codes"])

    (docs.select("lang", "text").mapInArrow(code, "shard int, codes binary").write.partitionBy("shard").option("compression", "zstd").parquet(f"{path}/codes"))
    none = np.zeros(2**power // 8, np.uint8)
    history, step = [none] * shards, 0  # bits before each of the last steps
    counters = spark.createDataFrame([], "segment int, packed binary")
    size = 2**power // SEGMENTS
    while step < shards or not np.array_equal(history[-1], history[-shards - 1]):
        # What passes now but did not a full cycle ago is within its cycle.
        sent = spark.sparkContext.broadcast((history[-1], history[-shards - 1] if step >= shards else None))

        def count(batches, sent=sent):
            now, old = sent.value
            for batch in batches:
                for codes in batch.column("codes"):
                    counted, before = [], None
                    for hashes, there in _phrases(np.frombuffer(codes.as_buffer(), np.uint32), most_words):
                        if before is None:
                            own = there if old is None else np.zeros(len(there), bool)
                        else:
                            own = there & before[0][:-1] & before[0][1:]
                            if old is not None:
                                own &= ~(before[1][:-1] & before[1][1:])
                        counted.append((hashes[own] >> np.uint64(64 - power)).astype(np.uint32))
                        before = [_bit(x, hashes, power) for x in (now, old) if x is not None]
                    slots, n = np.unique(np.concatenate(counted), return_counts=True)
                    cuts = np.searchsorted(slots, np.arange(SEGMENTS + 1) * size)
                    rows = [(s, _pack(slots[a:b] - s * size, np.minimum(n[a:b], least))) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["segment", "packed"])

        def add(batches):
            segment, total = None, np.zeros(size, np.int64)
            for batch in batches:
                for number, packed in zip(batch.column("segment").to_pylist(), batch.column("packed")):
                    if number != segment:
                        if segment is not None:
                            yield _sums(segment, total, least)
                        segment, total = number, np.zeros(size, np.int64)
                    slots, n = _unpack(packed.as_py())
                    total[slots] = np.minimum(total[slots] + n, least)
            if segment is not None:
                yield _sums(segment, total, least)

        ship_package(spark)
        new = spark.read.schema("codes binary, shard int").parquet(f"{path}/codes").where(F.col("shard") == step % shards).select("codes").mapInArrow(
            count, "segment int, packed binary")
        (new.unionByName(counters).repartition("segment").sortWithinPartitions("segment")
         .mapInArrow(add, "segment int, packed binary, bits binary").write.parquet(f"{path}/step={step}"))
        found = spark.read.parquet(f"{path}/step={step}")
        counters = found.select("segment", "packed")
        bits = none.copy().reshape(SEGMENTS, -1)
        for row in found.select("segment", "bits").toLocalIterator():  # a bit a counter
            bits[row.segment] = np.frombuffer(zstandard.decompress(row.bits), np.uint8)
        history = [*history[-shards:], bits.reshape(-1)]
        sent.unpersist()
        step += 1
    return history[-1]


def _sums(segment: int, total: np.ndarray, least: int) -> pa.RecordBatch:
    slots = np.flatnonzero(total)
    bits = np.packbits(total >= least, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([_pack(slots, total[slots])], pa.binary()), pa.array([zstandard.compress(bits, 1)], pa.binary())],
                                      ["segment", "packed", "bits"])


def phrase_counts(docs: DataFrame, least: int = 30, most_words: int = 4, shards: int = SHARDS, power: int = BITS) -> DataFrame:
    """lang, words, phrase and n of all phrases of one to ``most_words`` words that occur ``least`` times or more in a language.

    Rows with 0 words and an empty phrase hold the number of all words of each language. Reads lang and text.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(frequent_bits(docs, least, most_words, shards, power))

    def run(batches):
        for block in (b for batch in batches for b in slices([batch], limit=BLOCK_BYTES)):
            words = Words(block)
            codes = words.codes()
            place = np.flatnonzero(codes)
            word = np.full(len(codes), -1)
            word[place] = np.arange(len(place))
            exact, full = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint64)
            exact[place] = full[place] = words.hashes
            found = []
            for k, (hashes, there) in enumerate(_phrases(codes, most_words), 1):
                if k > 1:
                    full = mix(full[:-1] * _STEP + exact[k - 1:] + np.uint64(k))
                at = np.flatnonzero(there)
                at = at[_bit(sent.value, hashes[at], power)]
                _, first, n = np.unique(full[at], return_index=True, return_counts=True)
                found.append((word[at[first]], np.full(len(first), k), n))
            first, size, n = (np.concatenate(x) for x in zip(*found))
            lang = pa.array(words.lang[words.row[first]], pa.string())
            yield pa.RecordBatch.from_arrays([lang, pa.array(size, pa.int32()), words.texts(first, size), pa.array(n, pa.int64())], names)
            rows, total = np.unique(words.row, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.lang[rows], pa.string()), pa.array(np.zeros(len(rows)), pa.int32()), pa.array([""] * len(rows), pa.string()),
                                              pa.array(total, pa.int64())], names)

    names, path = ["lang", "words", "phrase", "n"], fresh_path(spark, "phrase_counts")
    counts = docs.select("lang", "text").mapInArrow(run, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    counts.where(f"n >= {int(least)} or words = 0").write.parquet(path)
    return spark.read.parquet(path)


def collocations(docs: DataFrame, most: int = 2000, least: int = 30, most_words: int = 4, covered: int = 80, shards: int = SHARDS,
                 power: int = BITS) -> DataFrame:
    """The ``most`` best phrases of two to ``most_words`` words in each language: lang, rank, phrase, a, l, r, n and score.

    A phrase lies within a piece of text between punctuation marks and line breaks, and its words are compared in lower
    case (A to Z). It occurs a times, and l and r are the occurrences of its two parts at the cut where they say least for it;
    the score is the whole part of 2,000,000 a / (l + r), and n counts all words of the language. Phrases inside a longer one
    that accounts for ``covered`` percent of their occurrences are left out. Equal scores go by a, then by the phrase.

    Reads lang and text. NULL and empty texts add nothing; documents without a language form one named ``und``. Repeated
    rows count as often as they occur. An empty table has no phrases.
    """
    counts = phrase_counts(docs, least, most_words, shards, power)
    long = counts.where("words > 1").withColumnRenamed("n", "a").withColumn("parts", F.split("phrase", " "))
    part = counts.where("words > 0")
    cuts = long.select("lang", "phrase", "words", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut", F.array_join(F.slice("parts", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.col("words")), " ").alias("right"))
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(28, 0)) * 2000000 div cast(l + r as decimal(28, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(parts, i, k), ' '))))")
    longer = long.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longest is null or cast(longest as decimal(28, 0)) * 100 < cast(a as decimal(28, 0)) * {int(covered)}")
    best = [F.desc("worst.score"), F.desc("a"), F.asc("phrase")]
    # Most phrases may be of one language, so its best are taken in parts first.
    for key in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    total = counts.where("words = 0").select("lang", "n")
    return kept.join(total, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
