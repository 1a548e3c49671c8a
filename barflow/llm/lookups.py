"""Look up what documents need in a sharded table, without sending a row per occurrence.

Documents are dealt with in blocks of a few megabytes. Each block asks every shard once for its distinct
keys, shards answer, and the answers meet the block again. Keys are 64-bit hashes and a shard owns one
range of them, so a block's sorted keys are cut into one piece per shard and the answers, in shard order,
line up with them. A key that every document holds is asked for once per block, so it cannot overload a shard.

Blocks are cut the same way in both reads of the documents. That holds for tables read from files; write the
result of other steps first. A block whose answers do not line up raises an error.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barflow.llm.texts import release_memory, slices
from barflow.session import ship_package

BLOCK_BYTES = 8 << 20

Ask = Callable[[pa.RecordBatch], tuple[np.ndarray, Callable[[int, int], bytes]]]


def shard_bounds(shards: int) -> np.ndarray:
    """The first key of each shard but the first."""
    return np.array([2**64 * k // shards for k in range(1, shards)], np.uint64)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return np.searchsorted(shard_bounds(shards), keys, "right").astype(np.int32)


def _numbered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    task = TaskContext.get().partitionId()
    for i, batch in enumerate(slices(batches, limit=limit)):
        yield (task << 32) + i, batch


def consult(docs: DataFrame, ask: Ask, answer: Callable[..., Iterable[bytes]],
            use: Callable[[int, pa.Table, list[bytes]], Iterator[pa.RecordBatch]], schema: str,
            shards: int, table: DataFrame | None = None, limit: int = BLOCK_BYTES, apart: bool = False) -> DataFrame:
    """Apply ``use`` to every block of ``docs`` and the answers to its questions.

    ``ask(block)`` gives the block's sorted distinct keys and a function that packs keys a to b as bytes.
    ``answer(packed questions, rows of the table)`` gives one packed answer per question; the table has a
    column ``shard``. Without a table the questions of a shard come one by one, so an ``answer`` that yields
    as it reads holds no more than one of them. With ``apart`` each shard has a task of its own, for answers that take long but
    little room. ``use(number, block, answers)`` gets the answers in key order. Blocks hold about ``limit`` bytes.
    """
    ship_package(docs.sparkSession)

    def asking(batches):
        bounds = shard_bounds(shards)
        for block, batch in _numbered(batches, limit):
            keys, pack = ask(batch)
            cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            rows = [(s, block, pack(a, b)) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.binary()))], ["shard", "block", "packed"])

    def answering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers of one shard, each sent off before the next question is read."""
        release_memory()
        waiting: deque[tuple[int, int]] = deque()

        def asked() -> Iterator[bytes]:
            for batch in batches:
                for shard, block, packed in zip(*(batch.column(c) for c in ("shard", "block", "packed"))):
                    waiting.append((shard.as_py(), block.as_py()))
                    yield packed.as_py()

        for packed in answer(asked()):
            shard, block = waiting.popleft()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([block], pa.int64()), pa.array([packed], pa.binary())],
                                             ["shard", "block", "packed"])

    def answering_from(questions: pa.Table, rows: pa.Table) -> pa.Table:
        if not questions.num_rows:
            return questions
        release_memory()
        packed = list(answer(questions["packed"].to_pylist(), rows))
        return pa.table([questions["shard"], questions["block"], pa.array(packed, pa.binary())], ["shard", "block", "packed"])

    questions = docs.mapInArrow(asking, "shard int, block long, packed binary")
    kind = "shard int, block long, packed binary"
    if apart:
        questions = questions.repartitionById(shards, "shard")
    if table is None:
        answers = questions.groupBy("shard").applyInArrow(answering, kind)
    else:
        answers = questions.groupBy("shard").cogroup(table.groupBy("shard")).applyInArrow(answering_from, kind)
    return with_blocks(docs, answers, use, schema, limit)


def with_blocks(docs: DataFrame, sent: DataFrame, use: Callable[[int, pa.Table, list[bytes]], Iterator[pa.RecordBatch]],
                schema: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``use(number, block, packed)`` to every block of ``docs`` and what was sent to it, in shard order.

    ``sent`` has the columns shard, block and packed.
    """
    ship_package(docs.sparkSession)

    def packing(batches):
        for block, batch in _numbered(batches, limit):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["block", "packed"])

    def using(block: pa.Table, packed: pa.Table) -> pa.Table:
        release_memory()
        with pa.ipc.open_stream(block["packed"][0].as_buffer()) as stream:
            own = stream.read_all()
        ordered = packed.sort_by("shard")["packed"].to_pylist() if packed.num_rows else []
        return pa.Table.from_batches(list(use(block["block"][0].as_py(), own, ordered)))

    blocks = docs.mapInArrow(packing, "block long, packed binary")
    return blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(using, schema)


def shard_count(docs: DataFrame) -> int:
    """As many shards as the session's shuffles have partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
