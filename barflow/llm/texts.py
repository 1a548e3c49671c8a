"""Texts of an Arrow column as one byte buffer, with words and their hashes found by array operations.

Tasks work through slices of a few megabytes, so their memory does not depend on the table or partition
size; only a single document longer than a slice is held whole. NULL texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
HASH_BYTES = 1 << 19
LONG = 256  # bytes from which a span is hashed alone
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

# White space that separates words: tab to carriage return, and the space.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def release_memory() -> None:
    """Give memory that is free in this worker back to the system. Workers are kept for later tasks, and others need it meanwhile."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim is not None:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        release_memory()


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offsets of each row in them."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the range of its words (as offsets)."""
    n = len(data)
    apart = np.ones(n + 2, bool)  # separators, with one before the first and after the last byte
    apart[1:-1] = SEPARATOR[data]
    solid = ~apart[1:-1]
    before, after = apart[:-2].copy(), apart[2:].copy()
    before[offsets[offsets < n]] = True
    after[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    out = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 2**64)):
        p = np.full(1 << bits, factor, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes. Spans are in order of start and of end.

    Short spans are hashed together, from prefix sums. Long ones could be made to collide there, so XXH64 takes them.
    """
    out = np.empty(len(starts), np.uint64)
    size = ends - starts
    long = np.flatnonzero(size >= LONG)
    if len(long):
        raw = memoryview(np.ascontiguousarray(data))
        out[long] = [xxhash.xxh64_intdigest(raw[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        short = np.flatnonzero(size < LONG)
        out[short] = _short_hashes(data, starts[short], ends[short])
        return out
    return _short_hashes(data, starts, ends)


def _short_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(data), HASH_BYTES))).tolist(), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        low, high = int(starts[a]), int(ends[b - 1])
        power, inverse = _powers(max(HASH_BYTES.bit_length(), (high - low + 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[:high - low], out=sums[1:])
        start, end = starts[a:b] - low, ends[a:b] - low
        out[a:b] = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return out


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes of ``keys``, where each first occurs, and the place of every key among them.

    Sorting the upper bits of each hash with its position below takes far less time than an indirect sort.
    """
    bits = np.uint64(max(1, len(keys).bit_length()))
    places = np.uint64((1 << int(bits)) - 1)
    order = ((np.sort((keys & ~places) | np.arange(len(keys), dtype=np.uint64))) & places).astype(np.int64)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    found = ordered[new]
    if (found[1:] <= found[:-1]).any():  # different hashes with equal upper bits
        return np.unique(keys, return_index=True, return_inverse=True)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return found, order[new], which


def ragged(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions first[i] .. first[i] + lengths[i] - 1, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))
