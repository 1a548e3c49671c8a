"""Byte-level byte-pair encoding in which every distinct word of the corpus is encoded once, and decoding.

Blocks of documents send their distinct words to the shards that own them; a shard encodes each of its words
once and sends the ids back to the blocks that asked, which put them together by position.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.lookups import consult, shard_count
from barflow.llm.pretokens import byte_level_pieces
from barflow.llm.texts import buffer, distinct, ragged, slices, span_hashes
from barflow.session import ship_package

# The split pattern of the encoding, for the library that encodes single words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KNOWN = 1 << 20  # words whose ids a shard remembers
SHARDS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def word_shards(docs: DataFrame) -> int:
    """How many shards own the words: enough to keep all cores busy, however many partitions shuffles have.

    Every block of documents asks every shard, so shards that grew with the table would make the work grow with its square.
    A shard takes its questions one by one and needs no more memory for a larger table.
    """
    return min(shard_count(docs), max(SHARDS, 4 * docs.sparkSession.sparkContext.defaultParallelism))


def _pack(lengths: np.ndarray, values: bytes) -> bytes:
    head = np.append(len(lengths), lengths).astype("<u4").tobytes()
    return zstandard.compress(head + values, 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    return np.frombuffer(raw, "<u4", n, 4).astype(np.int64), raw[4 * (n + 1):]


def _distinct(batch) -> tuple[np.ndarray, ...]:
    """The block's bytes and pieces, its sorted distinct keys, where each first occurs, and the key of every piece."""
    column = batch.column("text")
    data, offsets = buffer(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    starts, ends = byte_level_pieces(data, offsets)
    keys, first, which = distinct(span_hashes(data, starts, ends))
    return data, offsets, starts, ends, keys, first, which


def encode(docs: DataFrame, ranks_path: str, remembered: int = KNOWN) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit integers) of every text.

    Reads ``doc_id`` and ``text``; other columns are left out. A NULL or empty text has no ids. Strings of
    special tokens are ordinary text. Repeated rows are encoded as often as they occur.
    A shard that owns more than ``remembered`` words forgets them and starts again, so its memory does not grow with the table.
    """
    ranks = read_ranks(ranks_path)

    def ask(batch):
        data, _, starts, ends, keys, first, _ = _distinct(batch)
        starts, lengths = starts[first], (ends - starts)[first]
        return keys, lambda a, b: _pack(lengths[a:b], data[ragged(starts[a:b], lengths[a:b])].tobytes())

    def answer(questions):
        import tiktoken

        one, known = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), {}
        for question in questions:
            lengths, raw = _unpack(question)
            ends, coded = np.cumsum(lengths).tolist(), []
            for a, b in zip([0, *ends], ends):
                word = raw[a:b]
                ids = known.get(word)
                if ids is None:
                    if len(known) >= remembered:
                        known.clear()
                    ids = known[word] = np.array(one.encode_ordinary(word.decode()), "<u4").tobytes()
                coded.append(ids)
            yield _pack(np.fromiter(map(len, coded), np.int64, len(coded)) // 4, b"".join(coded))

    def use(_, block, answers):
        _, offsets, starts, _, keys, _, which = _distinct(block)
        parts = [_unpack(x) for x in answers]
        lengths = np.concatenate([x[0] for x in parts]) if parts else np.zeros(0, np.int64)
        if len(lengths) != len(keys):
            raise RuntimeError("a block of documents changed between two reads; write the documents to a table first")
        table = np.frombuffer(b"".join(x[1] for x in parts), "<u4")
        first = np.cumsum(lengths) - lengths
        pieces = np.searchsorted(starts, offsets)
        before = np.concatenate([[0], np.cumsum(lengths[which])])[pieces]
        ids = [table[ragged(first[w], lengths[w])].tobytes() for w in (which[a:b] for a, b in zip(pieces[:-1], pieces[1:]))]
        yield pa.RecordBatch.from_arrays([block["doc_id"].combine_chunks(), pa.array(np.diff(before)), pa.array(ids, pa.binary())],
                                         ["doc_id", "n_tokens", "ids"])

    return consult(docs.select("doc_id", "text"), ask, answer, use, "doc_id long, n_tokens long, ids binary", word_shards(docs), apart=True)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace each row's ``ids`` by the bytes of their tokens, in a new column ``decoded``; NULL ids give NULL."""
    tokens = sorted((rank, token) for token, rank in read_ranks(ranks_path).items())
    table = np.frombuffer(b"".join(t for _, t in tokens), np.uint8)
    lengths = np.zeros(tokens[-1][0] + 1, np.int64)
    lengths[[r for r, _ in tokens]] = [len(t) for _, t in tokens]
    first = np.cumsum(lengths) - lengths

    def run(batches):
        for batch in batches:
            for part in slices([batch], "ids"):
                out = [x if x is None else table[ragged(first[i], lengths[i])].tobytes()
                       for x in part.column("ids").to_pylist() for i in [np.frombuffer(x or b"", "<u4")]]
                yield part.append_column("decoded", pa.array(out, pa.binary()))

    ship_package(encoded.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, schema + ", decoded binary")
