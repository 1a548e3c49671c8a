"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in a few bits.

Fingerprints are cut into six blocks of bits. Two that differ in at most three bits agree in at least three
whole blocks, so each fingerprint is filed once under every choice of three blocks, and only those filed
together are compared. Equal fingerprints are merged first, and a group filed together gives a tree of
links, not all its pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.llm.texts import SEPARATOR, slices, buffer
from barflow.session import fresh_path, ship_package

# Multipliers of the XXH64 hash.
P1, P2, P3, P4, P5 = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[SEPARATOR] = 32
# Groups of fingerprints up to this size are compared pair by pair, larger ones are filed more finely first.
PAIRWISE = 4096


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many spans of one buffer at once."""
    padded = np.append(data, np.zeros(8, np.uint8))
    wide = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at, size = starts.astype(np.int64), ends - starts
    h = np.full(len(at), (seed + int(P5)) % 2**64, np.uint64)
    long = np.flatnonzero(size >= 32)
    if len(long):
        lanes = [np.full(len(long), (seed + x) % 2**64, np.uint64) for x in (int(P1) + int(P2), int(P2), 0, -int(P1))]
        place, left, own = at[long].copy(), size[long].copy(), np.arange(len(long))
        while len(own):
            for k, lane in enumerate(lanes):
                lane[own] = _turn(lane[own] + wide[place[own] + 8 * k] * P2, 31) * P1
            place[own] += 32
            left[own] -= 32
            own = own[left[own] >= 32]
        value = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            value = (value ^ (_turn(lane * P2, 31) * P1)) * P1 + P4
        h[long], at[long] = value, place
    h += size.astype(np.uint64)
    own = np.flatnonzero(ends - at >= 8)
    while len(own):
        h[own] = _turn(h[own] ^ (_turn(wide[at[own]] * P2, 31) * P1), 27) * P1 + P4
        at[own] += 8
        own = own[ends[own] - at[own] >= 8]
    own = np.flatnonzero(ends - at >= 4)
    h[own] = _turn(h[own] ^ ((wide[at[own]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at[own] += 4
    own = np.flatnonzero(ends > at)
    while len(own):
        h[own] = _turn(h[own] ^ (padded[at[own]].astype(np.uint64) * P5), 11) * P1
        at[own] += 1
        own = own[ends[own] > at[own]]
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def simhashes(column: pa.Array, words: int, seed: int = 42) -> np.ndarray:
    """The 64-bit fingerprint of each text: a bit is set if over half of the shingle hashes have it."""
    empty, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    data, offsets = buffer(pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), empty, line_feed))
    data, solid = LOWER[data], ~SEPARATOR[data]
    last = np.flatnonzero(solid[:-1] & ~solid[1:])  # last byte of each word; a line feed ends every text
    per_text = np.diff(np.searchsorted(last, offsets))
    keep = solid.copy()
    keep[last + 1] = True  # one separator after each word
    data = data[keep]
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1) if len(ends) else ends
    # Shingle i spans words first[i] to final[i]; short texts are one shingle.
    counts = np.where(per_text > 0, np.maximum(per_text - words + 1, 1), 0)
    begin = np.cumsum(per_text) - per_text
    own = np.repeat(np.arange(len(counts)), counts)
    first = begin[own] + np.arange(len(own)) - (np.cumsum(counts) - counts)[own]
    final = np.minimum(first + words, begin[own] + per_text[own]) - 1
    hashes = xxh64(data, starts[first], ends[final], seed)
    full = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint64)
    if len(full):
        at, half = (np.cumsum(counts) - counts)[full], counts[full] / 2
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), at)
            out[full] |= (ones > half).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every text; one without words has 0."""
    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(simhashes(batch.column("text"), words).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _masks(free: int, parts: int, bits: int) -> list[int]:
    """Masks that keep all but ``bits`` of ``parts`` even parts of the set bits of ``free``, and all other bits."""
    places = np.array_split([b for b in range(64) if free >> b & 1], parts)
    return [2**64 - 1 - sum(1 << int(b) for k in drop for b in places[k]) for drop in combinations(range(parts), bits)]


def links(prints: np.ndarray, keys: np.ndarray, distance: int, free: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links between fingerprints that have the same key; ``keys`` are sorted.

    Groups above ``PAIRWISE`` are filed again by finer blocks of the bits in which they can differ.
    """
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(np.append(edge, len(keys)))
    if free is not None and free.bit_count() > 12:
        for a, n in zip(edge[size > PAIRWISE], size[size > PAIRWISE]):
            group = prints[a:a + n]
            for mask in _masks(free, 5 + distance, distance):
                order = np.argsort(group & np.uint64(mask), kind="stable")
                yield from links(group[order], (group & np.uint64(mask))[order], distance, free & (2**64 - 1 - mask))
        small = np.repeat(size <= PAIRWISE, size)
        prints, size = prints[small], size[size <= PAIRWISE]
    after = np.repeat(np.cumsum(size), size)  # end of each element's group
    root = np.arange(len(prints))
    i, lag = np.arange(len(prints)), 1
    while len(i := i[i + lag < after[i]]):
        near = i[np.bitwise_count(prints[i] ^ prints[i + lag]) <= distance]
        joined = False
        for a in near[root[near] != root[near + lag]].tolist():
            x, y = a, a + lag
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)], joined = min(x, y), True
        while joined:
            higher = root[root]
            joined = bool((higher != root).any())
            root = higher
        lag += 1
    own = np.flatnonzero(root != np.arange(len(root)))
    yield prints[own], prints[root[own]]


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every document.

    Fingerprints link if they differ in at most ``distance`` bits; a component is all that links reach, named
    by its smallest doc_id. Reads ``doc_id`` and ``text``; other columns are left out. NULL texts and texts
    without words have fingerprint 0 and link like any other. Repeated rows each get a row.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "simhash")
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.parquet(path)
    masks = _masks(2**64 - 1, 3 + distance, distance)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]

    def run(batches):
        held: dict[int, np.ndarray] = {}

        def settle(rows: np.ndarray, table: int):
            order = rows & np.uint64(masks[table])
            for a, b in links(rows, order, distance, 2**64 - 1 - masks[table]):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:  # sorted by table and key; a group may go on in the next batch
            tables, rows = batch.column("at").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
            for table in np.unique(tables).tolist():
                for other in [t for t in held if t != table]:
                    yield from settle(held.pop(other), other)
                own = np.append(held.pop(table, rows[:0]), rows[tables == table])
                key = own & np.uint64(masks[table])
                end = int(np.flatnonzero(key != key[-1])[-1]) + 1 if (key != key[-1]).any() else 0
                if end:
                    yield from settle(own[:end], table)
                held[table] = own[end:]
        for table, rows in held.items():
            yield from settle(rows, table)

    filed = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("at", "key"))
             .repartition("at", "key").sortWithinPartitions("at", "key"))
    found = fresh_path(spark, "simhash_links")
    filed.select("at", "fingerprint").mapInArrow(run, "a long, b long").distinct().write.parquet(found)
    roots = components(spark.read.parquet(found)).select(F.col("node").alias("fingerprint"), "root")
    groups = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
