"""Pack token ids of documents into sequences of one length by concatenating and cutting.

All documents form one stream of ids. Task totals give each document's place in it, and the stream is cut
at every multiple of the sequence length, so only the last sequence has padding. Each piece is a boundary
record: it says which ids of which document lie where in which sequence.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.positions import with_global_start
from barflow.llm.pretokens import PieceCodes, model_encoder, word_pieces
from barflow.llm.texts import buffer, slices
from barflow.session import fresh_path, ship_package


def normalized(text: str | None) -> str:
    """Composed, and lower case character by character (a capital sigma has only one lower case)."""
    return unicodedata.normalize("NFC", text or "").replace("Σ", "σ").lower()


def word_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of each text with ``end_id`` after it, as little-endian 32-bit integers, and their place in the task."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()

    def run(batches):
        code, before, task = PieceCodes(model_encoder(vocabulary)), 0, TaskContext.get().partitionId()
        for batch in slices(batches):
            data, offsets = buffer(pa.array(map(normalized, batch.column("text").to_pylist()), pa.large_string()))
            starts, ends = word_pieces(data, offsets)
            ids, lengths = code(data, starts, ends)
            cuts = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            ids = ids.astype("<u4")
            end = np.array([end_id], "<u4").tobytes()
            sizes = np.diff(cuts) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), task, np.int32)),
                 pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([ids[a:b].tobytes() + end for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["doc_id", "task", "before", "doc_tokens", "ids"])
            before += int(sizes.sum())

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, task int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids, every id in exactly one piece.

    Reads ``doc_id`` and ``text``; other columns are left out. A NULL or empty text is the end id alone.
    Repeated rows are packed as often as they occur. No documents give no pieces. The ids are written once
    to the shared folder, so that a lost executor does not change where documents lie.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian 32-bit
    integers), doc_tokens, sequence_id, offset (first place in the sequence).
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "packing")
    word_token_ids(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(path)
    placed = with_global_start(spark.read.parquet(path), "doc_tokens")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "doc_tokens", "ids"))):
                at = 0
                while at < n:
                    sequence, offset = divmod(first + at, length)
                    size = min(n - at, length - offset)
                    rows.append((doc, at, size, ids[4 * at:4 * (at + size)], n, sequence, offset))
                    at += size
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                                 ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.select("doc_id", "first", "doc_tokens", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences for training: their ids padded to ``length``, and the documents within."""
    row = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    padding = F.lit(int(pad_id).to_bytes(4, "little") * length)
    return (pieces.groupBy("sequence_id").agg(row.alias("parts"))
            .select("sequence_id", F.substring(F.concat(joined, padding), 1, 4 * length).alias("ids"),
                    F.transform("parts", lambda x: F.struct(x["doc_id"], x["offset"], x["length"])).alias("documents")))
