"""Shards of even size through a fixed number of virtual slots.

A record's id decides its slot for good. A small versioned map says which shard holds each slot, so shards
are evened out or added by editing the map and moving whole slots, without hashing records anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.session import fresh_path, read_written

SLOTS = 4096


def virtual_slot(slots: int = SLOTS):
    """The slot of a record, from ``doc_id`` alone."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")


def assign(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: slots from the largest to the smallest, each to the shard with the fewest bytes."""
    load = [(0, 0, s) for s in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        size, held, shard = heapq.heappop(load)
        out[slot] = shard
        heapq.heappush(load, (size + sizes.get(slot, 0), held + 1, shard))
    return out


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new sizes or another number of shards, moving few slots.

    Slots of dropped shards move first; then the fullest shard gives its largest slot that fits to the
    emptiest one for as long as that narrows the gap between the two.
    """
    out = dict(current)
    load = {s: 0 for s in range(shards)}
    held: dict[int, set[int]] = {s: set() for s in range(shards)}
    for slot, shard in out.items():
        if shard < shards:
            load[shard] += sizes.get(slot, 0)
            held[shard].add(slot)

    def move(slot: int, to: int) -> None:
        if out[slot] < shards:
            load[out[slot]] -= sizes.get(slot, 0)
            held[out[slot]].discard(slot)
        out[slot] = to
        load[to] += sizes.get(slot, 0)
        held[to].add(slot)

    for slot in sorted((s for s, shard in current.items() if shard >= shards), key=lambda s: (-sizes.get(s, 0), s)):
        move(slot, min(load, key=lambda s: (load[s], s)))
    while True:
        high, low = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        gap = load[high] - load[low]
        fitting = [s for s in held[high] if 0 < sizes.get(s, 0) < gap]
        if not fitting:
            return out
        move(min(fitting, key=lambda s: (abs(2 * sizes.get(s, 0) - gap), s)), low)


def write_map(spark: SparkSession, slot_map: dict[int, int], path: str, version: int) -> None:
    """Store a map under its version; an existing version is never overwritten."""
    spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the newest map below ``path``, or None if there is none."""
    maps = read_written(spark, path)
    return None if maps is None else maps.agg(F.max("version")).first()[0]


def update_map(spark: SparkSession, path: str, sizes: dict[int, int], shards: int, slots: int) -> int:
    """The version of the map that fits these sizes and shards: the newest one, or the next if slots have to move."""
    version = latest_version(spark, path)
    if version is None:
        write_map(spark, assign(sizes, shards, slots), path, 0)
        return 0
    current = {r["virtual_slot"]: r["shard"] for r in read_map(spark, path, version).collect()}
    if len(current) != slots:
        raise ValueError(f"the map has {len(current)} slots, not {slots}; their number is fixed")
    edited = rebalance(current, sizes, shards)
    if edited == current:
        return version
    write_map(spark, edited, path, version + 1)
    return version + 1


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes in each slot: at most one row per slot reaches the driver."""
    return {r["virtual_slot"]: r["bytes"] for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def shard(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """doc_id, size, text_crc32, virtual_slot, shard, and the record's place in its shard (from 0, without gaps).

    The size is the text's UTF-8 bytes plus one; a NULL text counts as empty. Reads ``doc_id`` and ``text``;
    other columns are left out. Rows with a NULL id share one slot; repeated rows lie in one shard. Maps are kept in
    versions below ``map_path``, by default a new folder in the shared one: a later run edits the newest map, moving few
    slots to even out new sizes or another number of shards, and writes the next version.
    """
    spark = docs.sparkSession
    path, text = fresh_path(spark, "sharding"), F.coalesce("text", F.lit(""))
    docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                virtual_slot(slots).alias("virtual_slot"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    records = spark.read.parquet(path)
    map_path = map_path or fresh_path(spark, "slot_maps")
    version = update_map(spark, map_path, slot_sizes(records), shards, slots)
    # The high bits of a row number are the task that wrote it. Rows are counted within task and shard, then
    # the counts of earlier tasks are added.
    placed = (records.join(F.broadcast(read_map(spark, map_path, version)), "virtual_slot")
              .withColumn("task", F.shiftright("row", 33)))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("task", "shard").agg(F.count("*").alias("n")).select(
        "task", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("task", "shard").orderBy("row")) - 1
    return (placed.withColumn("within", within).join(starts, ["task", "shard"])
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("within")).alias("place")))
