"""Files of token ids in byte-aligned code, in document order.

Ids are replaced by their frequency rank, so common ids take one byte. Each rank takes one to four bytes;
two bits per rank in a separate control part give its size, four sizes to a control byte. A lookup table of
the 256 control bytes decodes them without a loop over ids.

A file set is a folder with ``documents`` (Parquet rows doc_id, n_tokens, control, data, task, before; one
part file per range of doc_id) and ``ranks`` (the id of every rank).
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.positions import with_global_start
from barflow.llm.pretokens import byte_level_pieces, shared_codes
from barflow.llm.texts import buffer, slices
from barflow.session import fresh_path, ship_package

# Sizes in bytes of the four values that each control byte stands for.
SIZES = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1

PART_IDS = 1 << 22  # about how many ids a part file holds


def encode_ranks(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of non-negative 32-bit values."""
    values = values.astype(np.uint32)
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    padded[:len(code)] = code
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) <= code[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that control and data bytes hold."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").reshape(-1)


def byte_level_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of each text with ``end_id`` after it, as little-endian 32-bit integers."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    spec = json.loads(vocabulary)["pre_tokenizer"]
    if spec.get("type") != "ByteLevel" or spec.get("add_prefix_space"):
        raise ValueError("the tokenizer must split at byte level and add no space before a text")

    def run(batches):
        code, end = shared_codes(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            data, offsets = buffer(batch.column("text"))
            starts, ends = byte_level_pieces(data, offsets)
            ids, lengths = code(data, starts, ends)
            cuts = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            ids = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([ids[a:b].tobytes() + end for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["doc_id", "ids"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _frequencies(ids: DataFrame) -> DataFrame:
    """How often each id occurs."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices([batch], "ids"):
                counts = np.bincount(buffer(part.column("ids"))[0].view("<u4")) if part.num_rows else total[:0]
                if len(counts) > len(total):
                    total, counts = counts.astype(np.int64), total
                total[:len(counts)] += counts
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64)), pa.array(total[own])], ["id", "n"])

    return ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Write a file set for the token ids of ``docs`` in ascending order of doc_id.

    Reads ``doc_id`` and ``text``; other columns are left out. A NULL or empty text is the end id alone, and
    repeated rows are written as often as they occur. The vocabulary bounds the table of ranks.
    """
    spark = docs.sparkSession
    work = fresh_path(spark, "token_ids")
    byte_level_token_ids(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(work)
    ids = spark.read.parquet(work)
    counted = _frequencies(ids).orderBy(F.desc("n"), "id").collect()
    ranked, parts = [r["id"] for r in counted], 1 + sum(r["n"] for r in counted) // PART_IDS
    spark.createDataFrame(enumerate(ranked), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    marks = [i / parts for i in range(1, parts)]
    found = ids.agg(F.percentile_approx("doc_id", marks, max(10_000, 10 * parts))).first()[0] if marks else None
    last = np.array(found or [], np.int64)  # the last doc_id of each part but the last

    def code(batches):
        for batch in batches:
            for part in slices([batch], "ids"):
                coded = [np.frombuffer(x, "<u4") for x in part.column("ids").to_pylist()]
                control, data = zip(*(encode_ranks(rank[x]) for x in coded))
                place = np.searchsorted(last, pc.fill_null(part.column("doc_id"), -2**63).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, coded), pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary()),
                     pa.array(place, pa.int32())], ["doc_id", "n_tokens", "control", "data", "part"])

    def place(batches):
        before, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            yield (batch.append_column("task", pa.array(np.full(len(sizes), task, np.int32)))
                   .append_column("before", pa.array(before + np.cumsum(sizes) - sizes)))
            before += int(sizes.sum())

    schema = "doc_id long, n_tokens long, control binary, data binary"
    # Coded before the shuffle: the code takes half the room of the ids. The ranges are known by then, as a shuffle
    # that looked for them would code all documents twice.
    (ids.mapInArrow(code, schema + ", part int").repartitionById(parts, "part").drop("part").sortWithinPartitions("doc_id")
     .mapInArrow(place, schema + ", task int, before long")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit integers)."""
    ship_package(spark)
    table = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def run(batches):
        for batch in batches:
            for part in slices([batch], "data"):
                ids = [table[decode_ranks(c, d, n)].tobytes() for c, d, n in
                       zip(*(part.column(x).to_pylist() for x in ("control", "data", "n_tokens")))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    placed = with_global_start(spark.read.parquet(f"{path}/documents"), "n_tokens", "start")
    return placed.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
