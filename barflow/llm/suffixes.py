"""Remove repeated passages: every byte covered by a string of 100 bytes that also starts earlier.

A suffix array over all suffixes of a corpus does not fit a shuffle, and most strings occur once. So the text
is cut at anchors: in every window of 100 bytes the gram with the smallest hash. Equal windows have equal
anchors, thus windows whose anchor occurs once anywhere are settled without being sent. The rest are dealt
by anchor, and each shard sorts their suffixes deep-shallow: by words of eight bytes to a shallow depth, then
by blind tries, which compare a group only where it branches. Suffixes that agree over 100 bytes are repeats.

Identical stretches within a block of documents are sent once. Where an anchor is very frequent, such as in a
line that many documents share, its windows are dealt one by one, by their own bytes, so no shard gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from barflow.llm.lookups import consult, shard_bounds, shard_count, with_blocks
from barflow.llm.texts import buffer, mix, ragged, span_hashes
from barflow.session import fresh_path

GRAM = 24  # bytes of an anchor
SHALLOW = 32  # bytes that are sorted word by word
FREQUENT = 10_000  # occurrences of an anchor above which its windows are dealt one by one
WINDOWS = 300_000  # suffixes that a shard sorts at once, beyond those of one anchor
_STEP = 1 << 18  # bytes whose windows are searched at once


def _column(table, name: str) -> pa.Array:
    column = table.column(name)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first and last window start, the anchor's hash and its place. Windows lie within texts."""
    out = []
    width = length - GRAM + 1
    last = np.maximum(offsets[1:] - length, offsets[:-1] - 1)  # last window start of each text
    for low in range(0, max(len(data) - length + 1, 0), _STEP):
        high = min(low + _STEP + length - 1, len(data))
        at = np.arange(low, high - GRAM + 1)
        grams = span_hashes(data, at, at + GRAM)
        value = (grams >> np.uint64(20) << np.uint64(20)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            value, size = np.minimum(value[:-size], value[size:]), 2 * size
        if size < width:
            value = np.minimum(value[:len(value) - (width - size)], value[width - size:])
        anchor = (value & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.arange(low, low + len(anchor))
        inside = starts <= last[np.searchsorted(offsets, starts, "right") - 1]
        starts, anchor = starts[inside], anchor[inside]
        if len(starts):
            cut = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
            out.append((starts[cut], starts[np.append(cut[1:], len(starts)) - 1], mix(grams[anchor[cut]]), low + anchor[cut]))  # mixed, as anchors have small hashes
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def _planes(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then the second ones, and so on: small values then pack well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unplanes(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _branch(own: np.ndarray, rank: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of suffixes by a value and leave out those then alone. Equal suffixes keep their order."""
    lead = value[np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))]
    mixed = np.zeros(len(lead), bool)
    mixed[rank[value != lead[rank]]] = True
    at = np.flatnonzero(mixed[rank])  # only groups with different values are sorted
    order = at[np.lexsort((value[at], rank[at]))]
    own[at], value[at] = own[order], value[order]
    return _groups(own, (rank[1:] != rank[:-1]) | (value[1:] != value[:-1]))


def _groups(own: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in groups of two or more, and the number of each one's group; ``change`` marks where groups end."""
    size = np.diff(np.flatnonzero(np.concatenate([[True], change, [True]])))
    return own[np.repeat(size > 1, size)], np.repeat(np.arange((size > 1).sum()), size[size > 1])


def equal_suffixes(data: np.ndarray, at: np.ndarray, bucket: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that agree with another one over ``length`` bytes, group after group, and each group's first place.

    ``at`` holds where suffixes start; groups list them in that order. Only suffixes of one ``bucket`` can agree.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    done, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    own = np.argsort(bucket, kind="stable")
    own, rank = _groups(own, np.diff(bucket[own]) != 0) if len(own) else (own, own)
    # Shallow: by words, while groups have more than one suffix.
    for depth in range(0, min(SHALLOW, length - 8), 8):
        if len(own):
            own, rank = _branch(own, rank, words[at[own] + depth])
    # Deep: a blind trie in each group. A node skips to the first place where its suffixes differ and branches there.
    while len(own):
        cut = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        place, lead = at[own], at[own[cut]][rank]
        common, same = np.full(len(own), length), np.arange(len(own))
        for depth in [*range(min(SHALLOW, length - 8), length - 8, 8), length - 8]:
            equal = words[place[same] + depth] == words[lead[same] + depth]
            if not equal.all():
                common[same[~equal]] = depth
                same = same[equal]
        node, size = np.minimum.reduceat(common, cut), np.diff(np.append(cut, len(own)))
        leaf = np.repeat(node >= length, size)
        done.append(own[leaf])
        sizes.append(size[node >= length])
        own, depth = own[~leaf], np.repeat(node, size)[~leaf]
        if len(own):
            rank = np.repeat(np.arange((node < length).sum()), size[node < length])
            own, rank = _branch(own, rank, words[at[own] + depth])
    size = np.concatenate(sizes)
    return np.concatenate(done), np.cumsum(size) - size


def _runs(starts: np.ndarray, ends: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that touch or overlap within a group; spans come in order of group and start."""
    if not len(starts):
        return starts, ends, group
    far = ends + group * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(far)
    new = np.append(True, (group[1:] != group[:-1]) | (starts[1:] + group[1:] * (int(ends.max()) + 2) > reach[:-1]))
    cut = np.flatnonzero(new)
    return starts[cut], np.maximum.reduceat(ends, cut), group[cut]


def _pack_table(**columns) -> bytes:
    sink, table = pa.BufferOutputStream(), pa.table(columns)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _open_table(packed: bytes) -> pa.Table:
    with pa.ipc.open_stream(packed) as stream:
        return stream.read_all()


def remove_repeats(docs: DataFrame, length: int = 100, frequent: int = FREQUENT, characters: bool = False) -> DataFrame:
    """All columns of ``docs`` but ``text``, and n_bytes, kept (the bytes left) and removed (start and end of removed runs).

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a smaller doc_id, or in
    the same document at a smaller place. Strings are judged on the input and lie within one document. Rows with one id
    are taken in the order of the table, so of equal ones the first stays whole; NULL ids count as smaller than all others. NULL texts are empty. Texts shorter than
    ``length`` stay whole. Columns of ``docs`` with the names of the new ones are replaced.
    Windows of anchors that occur more than ``frequent`` times are dealt one by one. With ``characters``, a character goes
    whole when a removed run cuts it in two, so that what is left is text.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark, shards = docs.sparkSession, shard_count(docs)
    others = [f for f in docs.schema.fields if f.name not in ("text", "n_bytes", "kept", "removed")]
    docs = docs.select(*(f"`{f.name}`" for f in others), "text")

    def ask(batch):
        keys, counts = np.unique(stretches(*buffer(_column(batch, "text")), length)[2] >> np.uint64(16), return_counts=True)

        def pack(a, b):
            return zstandard.compress(_planes(np.diff(keys[a:b], prepend=np.uint64(0))) + _planes(counts[a:b].astype("<u4")), 1)
        return keys << np.uint64(16), pack

    def answer(questions):
        raw = [zstandard.decompress(q) for q in questions]
        keys = [np.cumsum(_unplanes(x[:len(x) // 3 * 2], "<u8"), dtype=np.uint64) for x in raw]
        counts = [_unplanes(x[len(x) // 3 * 2:], "<u4") for x in raw]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, np.concatenate(counts))[which]
        level = (total > 1).astype(np.uint8) + (total > frequent)
        return [zstandard.compress(x.tobytes(), 1) for x in np.split(level, np.cumsum([len(k) for k in keys])[:-1])]

    def use(number, block, answers):
        data, offsets = buffer(_column(block, "text"))
        first, last, key, anchor = stretches(data, offsets, length)
        keys, which = np.unique(key >> np.uint64(16), return_inverse=True)
        level = np.frombuffer(b"".join(map(zstandard.decompress, answers)), np.uint8)
        if len(level) != len(keys):
            raise RuntimeError("a block of documents changed between two reads; write the documents to a table first")
        level = level[which]
        single = level == 2
        windows = ragged(first[single], (last - first + 1)[single])
        one = level == 1
        first, last, key, anchor = (np.concatenate(x) for x in (
            (first[one], windows), (last[one], windows), (key[one], span_hashes(data, windows, windows + length)), (anchor[one], windows)))
        order = np.argsort(first)
        first, last, key, anchor = first[order], last[order], key[order], anchor[order]
        row = np.searchsorted(offsets, first, "right") - 1
        ids = _column(block, "doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        # Of equal stretches in this block only the earliest can hold a first occurrence.
        content = span_hashes(data, first, last + length)
        order = np.lexsort((first, ids[row], content))
        new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
        repeated, sent = np.sort(order[~new]), np.sort(order[new])
        rows = []
        if len(repeated):
            start, end, own = _runs(first[repeated], last[repeated] + length, row[repeated])
            rows.append((-1, number, _pack_table(row=own, start=start - offsets[own], end=end - offsets[own])))
        sent = sent[np.argsort(key[sent], kind="stable")]
        cuts = [0, *np.searchsorted(key[sent], shard_bounds(shards)).tolist(), len(sent)]
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                x = sent[a:b]
                size = last[x] + length - first[x]
                rows.append((s, number, _pack_table(
                    key=key[x], doc_id=ids[row[x]], row=row[x].astype(np.int32), start=first[x] - offsets[row[x]],
                    size=size.astype(np.int32), anchor=(anchor[x] - first[x]).astype(np.int32), text=pa.array([data[ragged(first[x], size)].tobytes()] + [None] * (len(x) - 1), pa.binary()))))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.binary()))], ["shard", "block", "packed"])

    def later_windows(data, bucket, start, size, place, anchor):
        """Spans of the windows that also start earlier, with their stretch; stretches come by document and start."""
        count = size - length + 1
        at, piece = ragged(place, count), np.repeat(np.arange(len(count)), count)
        # Equal windows have equal anchors at equal distances. They are listed by document and start.
        away = (place + anchor)[piece] - at
        found, cut = equal_suffixes(data, at, bucket[piece] + away.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), length)
        later = np.sort(np.delete(found, cut))
        begin = start[piece[later]] + at[later] - place[piece[later]]
        return _runs(begin, begin + length, piece[later])

    def settle(group: pa.Table) -> pa.Table:
        parts = [_open_table(x) for x in group["packed"].to_pylist()]
        data = np.frombuffer(b"".join(p["text"][0].as_py() for p in parts), np.uint8)
        block = np.repeat(group["block"].to_numpy(), [p.num_rows for p in parts])
        key, doc, row, start, size, anchor = (np.concatenate([p[c].to_numpy() for p in parts])
                                              for c in ("key", "doc_id", "row", "start", "size", "anchor"))
        size = size.astype(np.int64)
        place = np.cumsum(size) - size
        order = np.argsort(key)
        new = np.append(True, np.diff(key[order]) != 0)
        windows = np.cumsum((size - length + 1)[order])
        # Some anchors at a time, so that memory does not grow with the shard.
        batch = np.maximum.accumulate(np.where(new, windows // WINDOWS, 0))
        out = []
        for own in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
            own = own[np.lexsort((start[own], row[own], block[own], doc[own]))]  # rows may repeat an id
            begin, end, piece = later_windows(data, key[own], start[own], size[own], place[own], anchor[own])
            out.append((begin, end, block[own[piece]], row[own[piece]]))
        begin, end, block, row = (np.concatenate(x) for x in zip(*out))
        order = np.argsort(block, kind="stable")
        begin, end, row = begin[order], end[order], row[order].astype(np.int64)
        blocks, cut = np.unique(block[order], return_index=True)
        packed = [_pack_table(row=row[a:b], start=begin[a:b], end=end[a:b]) for a, b in zip(cut, [*cut[1:], len(row)])]
        return pa.table({"shard": pa.array([group["shard"][0].as_py()] * len(packed), pa.int32()), "block": pa.array(blocks, pa.int64()),
                         "packed": pa.array(packed, pa.binary())})

    kind = "shard int, block long, packed binary"
    path = fresh_path(spark, "suffixes")
    consult(docs, ask, answer, use, kind, shards).write.parquet(path)
    sent = spark.read.parquet(path)
    settled = sent.where("shard >= 0").groupBy("shard").applyInArrow(settle, kind)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)

    def cut_out(_, block, spans):
        data, offsets = buffer(_column(block, "text"))
        tables = [_open_table(x) for x in spans]
        row, start, end = (np.concatenate([t[c].to_numpy() for t in tables]) if tables else np.zeros(0, np.int64) for c in ("row", "start", "end"))
        order = np.lexsort((start, row))
        start, end, row = _runs(start[order], end[order], row[order])
        change = np.zeros(len(data) + 1, np.int8)
        change[start + offsets[row]] += 1
        change[end + offsets[row]] -= 1
        stay = np.cumsum(change[:-1], dtype=np.int8) == 0
        if characters and len(data):
            own = np.cumsum((data & 0xC0) != 0x80) - 1
            cut = np.zeros(int(own[-1]) + 1, bool)
            cut[own[~stay]] = True
            stay = ~cut[own]
        left, bounds = data[stay].tobytes(), np.concatenate([[0], np.cumsum(stay)])[offsets]
        cuts = np.searchsorted(row, np.arange(len(offsets)))
        runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        columns = [_column(block, f.name) for f in others]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.diff(offsets)), pa.array([left[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
             pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs)],
            [*(f.name for f in others), "n_bytes", "kept", "removed"])

    return with_blocks(docs, sent.where("shard < 0").unionByName(settled), cut_out,
                       schema + ", n_bytes long, kept binary, removed array<struct<start: long, end: long>>")

