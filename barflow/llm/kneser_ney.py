"""An interpolated modified Kneser-Ney model of letters, counted and looked up by Spark.

The model predicts each byte of a text from the four bytes before, across words, so the order of words counts. Digits count as
one, and white space as spaces, of which the first after a word is predicted. If words are not joined, each is read as if it stood
alone. Grams are packed into integers. Spark counts the grams of the highest order; lower orders count how many different bytes stand
before a gram. Grams that share the last two bytes of their context, in all orders from three, live in one
shard, as sorted arrays of hashes and weights. Documents ask shards for the distinct grams of their distinct
words and of the distinct joints between these, so their traffic follows the vocabulary, not the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.lookups import consult, shard_bounds, shard_count
from barflow.llm.texts import SEPARATOR, buffer, mix, ragged, slices, span_hashes, words
from barflow.session import fresh_path, ship_package

ORDER = 5
BLOCK = 4 << 20  # bytes of text that are scored at once


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one occurrence of each distinct word, and the distinct word of every occurrence."""
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return first, which


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams that lie within each word and the spaces around it, and how many each word has.

    They end at its fourth byte and later, the last one at the space after it. Words of one or two bytes have none.
    """
    own = np.flatnonzero(ends - starts > ORDER - 3)
    size = (ends - starts)[own]
    full = size + 2  # a space before and after
    text = np.full(int(full.sum()), 32, np.uint8)
    text[ragged(np.cumsum(full) - full + 1, size)] = data[ragged(starts[own], size)]
    text[(text >= 48) & (text < 58)] = 48  # digits count as one
    at = ragged(np.cumsum(full) - full, size - (ORDER - 3))
    grams = text[at].astype(np.uint64)
    for k in range(1, ORDER):
        grams = grams << np.uint64(8) | text[at + k].astype(np.uint64)
    return grams, np.maximum(ends - starts - (ORDER - 3), 0)


def joints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_text: np.ndarray, joined: bool) -> np.ndarray:
    """What stands around the space before each word: three bytes of its text, the space, and the first three bytes of the word.

    A word of one or two bytes is followed by its space. Before the first word of a text, and before all words if they are not
    joined, there are spaces only.
    """
    width = ORDER - 2
    text = np.full((2 * width + 1, len(starts)), 32, np.uint8)
    fresh = np.zeros(len(starts) + 1, bool)
    fresh[per_text] = True
    own = np.flatnonzero(~fresh[:-1]) if joined else np.zeros(0, np.int64)
    begin = starts[per_text[np.searchsorted(per_text, own, "right") - 1]]  # no gram reaches back into another text
    for k in range(width):
        at = ends[own - 1] - width + k
        inside = np.flatnonzero(at >= begin)
        byte = data[at[inside]]
        text[k, own[inside]] = np.where(SEPARATOR[byte], 32, byte)
        long = np.flatnonzero(ends - starts > k)
        text[width + 1 + k, long] = data[starts[long] + k]
    text[(text >= 48) & (text < 58)] = 48
    packed = np.zeros(len(starts), np.uint64)
    for row in text:
        packed = packed << np.uint64(8) | row.astype(np.uint64)
    return packed


def joint_grams(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams that end at the bytes of each joint's word, and the joint that each belongs to."""
    grams, of = [], []
    for k in range(ORDER - 2):
        low = np.uint64(8 * (ORDER - 3 - k))
        # A word that has ended before this byte has no gram here.
        own = np.flatnonzero((packed >> low >> np.uint64(8)) & np.uint64(255) != 32) if k > 1 else np.arange(len(packed))
        grams.append(packed[own] >> low & np.uint64(2**(8 * ORDER) - 1))
        of.append(own)
    return np.concatenate(grams), np.concatenate(of)


def _keys(grams: np.ndarray) -> np.ndarray:
    """Sort keys of grams: a hash of the context's last two bytes, then the gram."""
    pair = (grams >> np.uint64(8)) & np.uint64(0xFFFF)
    return (mix(pair + np.uint64(1)) >> np.uint64(44) << np.uint64(44)) | grams


def count(docs: DataFrame, joined: bool = True) -> DataFrame:
    """The grams of the highest order in all texts of ``docs``, and how often each occurs (gram, n)."""
    def run(batches):
        grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in slices(batches):
            data, offsets = buffer(batch.column("text"))
            starts, ends, per_text = words(data, offsets)
            first, which = distinct_words(data, starts, ends)
            own, size = word_grams(data, starts[first], ends[first])
            weight = np.repeat(np.bincount(which, minlength=len(first)), size)
            met, n = np.unique(joints(data, starts, ends, per_text, joined), return_counts=True)
            begin, of = joint_grams(met)
            grams, back = np.unique(np.concatenate([grams, own, begin]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, weight, n[of]]), len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What is taken from grams counted once, twice and more often, from how many grams have the counts 1 to 4.

    Where a count is missing, as in tiny corpora or for single bytes, the usual 0.5, 1 and 1.5 stand in.
    """
    if not (ones and twos and threes and fours):
        return [0.5, 1.0, 1.5]
    y = ones / (ones + 2 * twos)
    found = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return [min(max(d, 0.05), k) for k, d in enumerate(found, 1)]


def _weights(grams: np.ndarray, n: np.ndarray, cut: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of each gram after its context, and each context with the share left for lower orders."""
    contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
    taken = np.asarray(cut)[np.minimum(n, 3) - 1]
    total = np.bincount(which, n, len(contexts))
    return (n - taken) / total[which], contexts, np.bincount(which, taken, len(contexts)) / total


def _pairs(table: np.ndarray, cut: dict[int, list[float]]) -> np.ndarray:
    """Probability of every byte after every single byte, from the grams of two bytes and how many bytes precede each."""
    pairs, n = table
    after = np.bincount((pairs & np.uint64(255)).astype(np.int64), minlength=256)  # different bytes before each byte
    seen = np.flatnonzero(after)
    low = np.full(256, 1 / 256)
    if len(seen):
        share, _, rest = _weights(seen.astype(np.uint64), after[seen], cut[1])
        low = low * rest[0]
        low[seen] += share
    out = np.tile(low, (256, 1))
    if len(pairs):
        share, contexts, rest = _weights(pairs, n, cut[2])
        out[contexts.astype(np.int64)] *= rest[:, None]
        out.reshape(-1)[pairs.astype(np.int64)] += share
    return out.reshape(-1)


def train(docs: DataFrame, joined: bool = True) -> tuple[DataFrame, np.ndarray, bool]:
    """The model of all texts of ``docs``, as :func:`fit` gives it. Texts without words add nothing."""
    return fit(count(docs, joined), joined)


def fit(counts: DataFrame, joined: bool = True) -> tuple[DataFrame, np.ndarray, bool]:
    """The model of counted grams: sharded arrays for orders three and up, a table of byte pairs, and whether words are joined.

    Without any grams all bytes are equally likely. The arrays are written to the shared folder. Only grams of two bytes
    reach the driver, 65,536 at most.
    """
    spark, shards, path = counts.sparkSession, shard_count(counts), fresh_path(counts.sparkSession, "kneser_ney")
    counts.write.parquet(f"{path}/counts")
    orders = {ORDER: spark.read.parquet(f"{path}/counts")}
    for order in range(ORDER - 1, 1, -1):
        orders[order] = orders[order + 1].groupBy(F.col("gram").bitwiseAND(F.lit(2**(8 * order) - 1)).alias("gram")).agg(F.count("*").alias("n"))
    grams = None
    for order, counted in orders.items():
        part = counted.select(F.lit(order).alias("order"), "gram", "n")
        grams = part if grams is None else grams.unionByName(part)
    grams.write.parquet(f"{path}/grams")
    grams = spark.read.parquet(f"{path}/grams")
    many = {r["order"]: r for r in grams.groupBy("order").agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5))).collect()}
    cut = {o: discounts(*(many[o][f"n{k}"] for k in range(1, 5))) if o in many else [0.5, 1.0, 1.5] for o in range(2, ORDER + 1)}
    cut[1] = [0.5, 1.0, 1.5]
    low = grams.where("order = 2").select("gram", "n").toArrow()
    pairs = _pairs((low["gram"].to_numpy().astype(np.uint64), low["n"].to_numpy()), cut)

    def place(batches):
        for batch in batches:
            keys = _keys(batch.column("gram").to_numpy().view(np.uint64))
            yield batch.append_column("shard", pa.array(np.searchsorted(shard_bounds(shards), keys, "right").astype(np.int32)))

    def store(rows: pa.Table) -> pa.Table:
        """Sorted arrays of a shard: shares of grams, and what contexts leave."""
        out = []
        for order in range(3, ORDER + 1):
            own = rows.filter(np.asarray(rows["order"]) == order)
            gram = own["gram"].to_numpy().view(np.uint64)
            share, contexts, rest = _weights(gram, own["n"].to_numpy(), cut[order])
            for kind, keys, weights in (("gram", gram, share), ("context", contexts, rest)):
                keys = mix(keys)
                at = np.argsort(keys)
                out.append((rows["shard"][0].as_py(), order, kind, keys[at].tobytes(), weights[at].astype("<f4").tobytes()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                        ["shard", "order", "kind", "hashes", "weights"])

    (grams.where("order > 2").mapInArrow(place, "order int, gram long, n long, shard int").groupBy("shard")
     .applyInArrow(store, "shard int, order int, kind string, hashes binary, weights binary").write.parquet(f"{path}/arrays"))
    return spark.read.parquet(f"{path}/arrays"), pairs, joined


def _look_up(arrays: dict, order: int, kind: str, keys: np.ndarray, missing: float) -> np.ndarray:
    hashes, weights = arrays.get((order, kind), (np.zeros(0, np.uint64), np.zeros(0, np.float32)))
    if not len(hashes):
        return np.full(len(keys), missing)
    keys = mix(keys)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[at] == keys, weights[at], missing)


def surprise(docs: DataFrame, model: tuple[DataFrame, np.ndarray, bool],
             also: Callable[[pa.Array], dict[str, np.ndarray]] = lambda texts: {}) -> DataFrame:
    """All columns of ``docs`` but ``text``, and bits (surprise of all words) and letters (predictions made).

    ``also`` may count more in each text; its integer arrays become columns by their names. The perplexity of a text is 2 to the power of bits / letters. Texts without words have 0 of both.
    """
    arrays, pairs, joined = model
    more = sorted(also(pa.array([], pa.string())))
    others = [f for f in docs.schema.fields if f.name not in ("text", "bits", "letters", *more)]

    def ask(batch):
        data, offsets = buffer(batch.column("text"))
        starts, ends, per_text = words(data, offsets)
        first, _ = distinct_words(data, starts, ends)
        begin, _ = joint_grams(np.unique(joints(data, starts, ends, per_text, joined)))
        keys = np.unique(_keys(np.append(word_grams(data, starts[first], ends[first])[0], begin)))
        return keys, lambda a, b: zstandard.compress(np.diff(keys[a:b], prepend=np.uint64(0)).tobytes(), 1)

    def answer(questions, rows):
        own = {(o, k): (np.frombuffer(h, np.uint64), np.frombuffer(w, "<f4")) for o, k, h, w in
               zip(*(rows[c].to_pylist() for c in ("order", "kind", "hashes", "weights")))}
        out = []
        for question in questions:
            keys = np.cumsum(np.frombuffer(zstandard.decompress(question), np.uint64), dtype=np.uint64)
            grams = keys & np.uint64(2**(8 * ORDER) - 1)
            chance = pairs[(grams & np.uint64(0xFFFF)).astype(np.int64)]
            for order in range(3, ORDER + 1):
                gram = grams & np.uint64(2**(8 * order) - 1)
                chance = chance * _look_up(own, order, "context", gram >> np.uint64(8), 1.0) + _look_up(own, order, "gram", gram, 0.0)
            out.append((-np.log2(chance)).astype("<f4").tobytes())
        return out

    def use(_, block, answers):
        texts = block["text"].combine_chunks()
        data, offsets = buffer(texts)
        starts, ends, per_text = words(data, offsets)
        first, which = distinct_words(data, starts, ends)
        grams, size = word_grams(data, starts[first], ends[first])
        met, meets = np.unique(joints(data, starts, ends, per_text, joined), return_inverse=True)
        begin, of = joint_grams(met)
        keys, back = np.unique(_keys(np.append(grams, begin)), return_inverse=True)
        bits = np.frombuffer(b"".join(answers), "<f4").astype(np.float64)
        if len(bits) != len(keys):
            raise RuntimeError("a block of documents changed between two reads; write the documents to a table first")
        per_word = np.bincount(np.repeat(np.arange(len(size)), size), bits[back[:len(grams)]], len(size))
        per_joint = np.bincount(of, bits[back[len(grams):]], len(met))
        total = [np.concatenate([[0], np.cumsum(x)])[per_text] for x in (per_word[which] + per_joint[meets], ends - starts + 1)]
        counts = also(texts)
        yield pa.RecordBatch.from_arrays(
            [*(block[f.name].combine_chunks() for f in others), pa.array(np.diff(total[0])), pa.array(np.diff(total[1]).astype(np.int64)),
             *(pa.array(counts[c].astype(np.int64)) for c in more)],
            [*(f.name for f in others), "bits", "letters", *more])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "bits double, letters long", *(f"`{c}` long" for c in more)])
    return consult(docs.select(*(f"`{f.name}`" for f in others), "text"), ask, answer, use, schema, shard_count(docs), arrays, BLOCK)
