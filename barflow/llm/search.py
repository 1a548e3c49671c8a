"""Exact top-k search by BM25 over an inverted index in shards, with block-max WAND pruning.

A shard indexes a few megabytes of documents: for every term its postings, cut at blocks of documents, with the
largest term frequency share of each block. The terms of a query are ordered by the most that they can add to a score.
The k-th best score so far sets a pivot: documents that hold only terms behind it cannot reach that score, so only the
postings before it are read. What the others may add is bounded for each block, and documents that can still get into
the result are scored in full. Terms that many documents of a shard share also have a row with a place for each document,
which is added up much faster than postings. Document frequencies and the mean length come from all documents, so scores of different
shards compare, and the best of all shards' answers are the exact result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.texts import buffer, ragged, slices, span_hashes, words
from barflow.session import fresh_path, ship_package

K1, B = 1.2, 0.75
SHARD_BYTES = 16 << 20  # text that a shard indexes at most
BLOCK = 64  # documents whose scores share a bound
COMMON = 16  # a term is common if one in so many documents of a shard holds it
PAIRS = 2_000_000  # terms of queries, counted for each query, that a round of searching sends to all tasks
SEEDS = 24  # postings of a query's strongest terms that set its first threshold
NO_ID = np.iinfo(np.int64).min  # stands for a NULL id
FIELDS = ("terms", "first", "doc", "share", "length", "ids")


def _postings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms and rows of all postings, sorted by both, their frequencies, and the number of words of each row."""
    data, offsets = buffer(column)
    starts, ends, per_text = words(data, offsets)
    length = np.diff(per_text)
    term, row = span_hashes(data, starts, ends), np.repeat(np.arange(len(length)), length)
    order = np.argsort(term, kind="stable")
    term, row = term[order], row[order]
    cut = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])))[:len(term)]
    return term[cut], row[cut], np.diff(np.append(cut, len(term))), length


def build_index(docs: DataFrame) -> DataFrame:
    """Write the index of all texts to the shared folder: one row of packed arrays a shard.

    Reads doc_id and text; words are compared as they are written. Texts without words match nothing.
    """
    def run(batches):
        for batch in slices(batches, limit=SHARD_BYTES):
            term, row, count, length = _postings(batch.column("text"))
            first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))[:len(term)]
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            arrays = (term[first], np.append(first, len(term)).astype(np.int32), row.astype(np.int32), count.astype(np.int32), length, ids)
            yield pa.RecordBatch.from_arrays([pa.array([len(length)], pa.int64()), pa.array([int(length.sum())], pa.int64()),
                                              *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["n_docs", "n_words", *FIELDS])

    ship_package(docs.sparkSession)
    path = fresh_path(docs.sparkSession, "search_index")
    docs.select("doc_id", "text").mapInArrow(run, "n_docs long, n_words long, " + ", ".join(f"{f} binary" for f in FIELDS)).write.option(
        "compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _frequencies(index: DataFrame) -> DataFrame:
    """In how many documents each term occurs."""
    def run(batches):
        for batch in batches:
            for terms, first in zip(batch.column("terms").to_pylist(), batch.column("first").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int64)), pa.array(np.diff(np.frombuffer(first, np.int32)).astype(np.int64))],
                                                 ["term", "df"])

    return index.select("terms", "first").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            term, row, _, _ = _postings(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").fill_null(NO_ID).take(pa.array(row)), pa.array(term.view(np.int64))], ["query", "term"])

    return queries.select("doc_id", "text").mapInArrow(run, "query long, term long")


class Shard:
    """One shard's index, ready to search."""

    def __init__(self, row: dict[str, bytes], mean_length: float):
        kinds = (np.uint64, np.int32, np.int32, np.int32, np.int64, np.int64)
        self.terms, self.first, self.doc, count, length, self.ids = (np.frombuffer(row[f], k) for f, k in zip(FIELDS, kinds))
        if not len(self.terms):
            return
        self.share = count * (K1 + 1) / (count + K1 * (1 - B + B * length[self.doc] / mean_length))
        size = np.diff(self.first)
        self.peak = np.maximum.reduceat(self.share, self.first[:-1])
        # Shares of common terms in every document, and the largest in each block of documents.
        common = np.flatnonzero(size * COMMON >= len(self.ids))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.shares = np.zeros((len(common), -(-len(self.ids) // BLOCK) * BLOCK), np.float32)
        at = ragged(self.first[common], size[common])
        self.shares[np.repeat(np.arange(len(common)), size[common]), self.doc[at]] = self.share[at]
        self.best = self.shares.reshape(len(common), -1, BLOCK).max(axis=-1)
        # The same postings by document.
        order = np.argsort(self.doc, kind="stable")
        self.own_term = np.repeat(np.arange(len(self.terms)), np.diff(self.first))[order]
        self.own_share = self.share[order]
        self.own_first = np.searchsorted(self.doc[order], np.arange(len(self.ids) + 1))
        self.weight = np.zeros(len(self.terms))  # of the present query's terms

    def _scores(self, docs: np.ndarray) -> np.ndarray:
        size = (self.own_first[1:] - self.own_first[:-1])[docs]
        at = ragged(self.own_first[docs], size)
        return np.bincount(np.repeat(np.arange(len(docs)), size), self.own_share[at] * self.weight[self.own_term[at]], len(docs))

    def _sums(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms ``at`` add to the score of every document."""
        row = self.row[at]
        rare = row < 0
        scores = weights[~rare].astype(np.float32) @ self.shares[row[~rare]]
        at, weights = at[rare], weights[rare]
        size = self.first[at + 1] - self.first[at]
        lists = ragged(self.first[at], size)
        return scores + np.bincount(self.doc[lists], self.share[lists] * np.repeat(weights, size), len(scores))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, threshold: float = 0.0) -> list[tuple[float, int]]:
        """Negative scores and ids of the best ``k`` documents whose score is ``threshold`` or more; equal ones by id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[at] == terms
        at, weights = at[hit], weights[hit]
        if not len(at):
            return []
        slack = 1 - (len(at) + 8) * 2.0**-22  # sums of single precision, or in another order, round differently
        most = self.peak[at] * weights
        order = np.argsort(-most)
        at, weights, most = at[order], weights[order], most[order]
        self.weight[at] = weights
        if not threshold:
            size = self.first[at + 1] - self.first[at]
            strongest = int(np.searchsorted(np.cumsum(size), SEEDS)) + 1
            scores = self._scores(np.unique(self.doc[ragged(self.first[at[:strongest]], size[:strongest])[:SEEDS]]))
            if len(scores) >= k:
                threshold = float(np.partition(scores, len(scores) - k)[len(scores) - k])
        behind = np.cumsum(most[::-1])[::-1]  # what a term and all weaker ones can add
        pivot = int((behind >= threshold * slack).sum())
        scores = self._sums(at[:pivot], weights[:pivot])
        if pivot < len(at):
            row = self.row[at[pivot:]]
            rare = row < 0
            bounds = weights[pivot:][~rare].astype(np.float32) @ self.best[row[~rare]] + most[pivot:][rare].sum()
            able = (scores > 0) & (scores + np.repeat(bounds, BLOCK) >= threshold * slack)
            scores = np.where(able, scores + self._sums(at[pivot:], weights[pivot:]), 0) if able.any() else np.zeros(len(scores))
        if len(scores) > k:
            threshold = max(threshold, float(np.partition(scores, len(scores) - k)[len(scores) - k]) * slack)
        docs = np.flatnonzero((scores > 0) & (scores >= threshold * slack))
        scores = self._scores(docs)
        self.weight[at] = 0
        if len(scores) > k:
            threshold = max(threshold * slack, np.partition(scores, len(scores) - k)[len(scores) - k])
        own = np.flatnonzero(scores >= threshold * slack)
        return sorted(zip((-scores[own]).tolist(), self.ids[docs[own]].tolist()))[:k]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the ``k`` best documents for each id in ``queries``.

    Every distinct word of a query's whole text counts. Both tables have doc_id and text. Rows of ``queries`` with one id,
    NULL included, are one query with the words of all. Equal scores go to the smaller id, NULL first. A query without
    words, or with none that occurs, has no results. Queries are searched in rounds of bounded size, each against the whole
    index; a round's answers are written before the next one starts.
    """
    spark = docs.sparkSession
    index = build_index(docs)
    n, total = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    mean_length = (total or 1) / (n or 1)
    path = fresh_path(spark, "search_queries")
    idf = F.log(1 + (F.lit(n or 0) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    _query_terms(queries).join(_frequencies(index), "term").select("query", "term", idf.alias("weight")).write.parquet(f"{path}/terms")
    weighted = spark.read.parquet(f"{path}/terms")
    rounds = max(1, math.ceil(weighted.count() / PAIRS))
    for number in range(rounds):
        own = weighted.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == number).toArrow()
        query, term, weight = own["query"].to_numpy(), own["term"].to_numpy().view(np.uint64), own["weight"].to_numpy()
        order = np.lexsort((term, query))
        order = order[np.append(True, (np.diff(query[order]) != 0) | (np.diff(term[order]) != 0))[:len(order)]]
        sent = spark.sparkContext.broadcast((query[order], term[order], weight[order]))

        def run(batches, sent=sent):
            query, term, weight = sent.value
            cuts = [*np.flatnonzero(np.append(True, np.diff(query) != 0))[:len(query)].tolist(), len(query)]
            best: list[list] = [[] for _ in cuts[1:]]
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard(row, mean_length)
                    if len(shard.terms):
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                            found = shard.search(term[a:b], weight[a:b], k, -best[i][-1][0] if len(best[i]) == k else 0.0)
                            best[i] = sorted(best[i] + found)[:k]
            rows = [(int(query[a]), [{"less": s, "other": d} for s, d in x]) for a, x in zip(cuts, best) if x]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.list_(pa.struct([("less", pa.float64()), ("other", pa.int64())])))], ["query_id", "top"])

        index.select(*FIELDS).mapInArrow(run, "query_id long, top array<struct<less: double, other: long>>").write.parquet(f"{path}/round={number}")
        sent.destroy()
    answers = spark.read.schema("query_id long, top array<struct<less: double, other: long>>").parquet(*(f"{path}/round={r}" for r in range(rounds)))
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
    no_id = F.lit(int(NO_ID))
    return answers.groupBy("query_id").agg(merged.alias("top")).select("query_id", F.posexplode("top").alias("place", "hit")).select(
        F.nullif("query_id", no_id).alias("query_id"), (F.col("place") + 1).alias("rank"), F.nullif("hit.other", no_id).alias("doc_id"),
        (-F.col("hit.less")).alias("score"))
