"""Repair the turns of conversations at the least cost, so that user and assistant alternate.

A repaired conversation holds an optional system turn, then pairs of user and assistant. Turns may be kept, given
another role or deleted, and empty turns inserted. The cheapest edits are a shortest path through four states, found
by dynamic programming from the last turn to the first. A long conversation is cut into pieces that run at once, each
from a guess of the costs after it. Costs that differ only by a constant lead to the same edits, and after some turns
a guess no longer matters; so pieces run again only where the guess was wrong by more than a constant. With the costs
known, the edits are traced from the first turn on, again in pieces that start from a guessed state.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import fresh_path, ship_package

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = ("su", "ua", "au")  # initials of roles that may follow each other
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping costs nothing
_SPACE = r"\x09-\x0D\x20"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


FINAL = _with_inserts([0, 99, 99, 0])


@cache
def _edits(turn: int, after: Costs) -> list[list[tuple[str, int, int]]]:
    """For each state the edits of one turn: name, cost including all later ones, and the next state.

    A turn is a number: twice the state that keeping it leads to (0 for other roles), plus 1 if it is truncated; -1 must go.
    """
    out = []
    for state in range(4):
        found = [("D", DELETE + after[state], state)]
        if turn >= 0:
            role, cut = divmod(turn, 2)
            if role == NEXT[state] or (role == SYSTEM and state == START):
                found.append(("K", TRUNCATED * cut + after[role], role))
            found.append(("R", REROLE + TRUNCATED * cut + after[NEXT[state]], NEXT[state]))
        out.append(found)
    return out


@cache
def costs_before(turn: int, after: Costs) -> tuple[Costs, int]:
    """Costs from each state before a turn to the end, less the smallest of them, and that one."""
    costs = _with_inserts([min(cost for _, cost, _ in found) for found in _edits(turn, after)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def _best(turn: int, after: Costs, state: int) -> tuple[str, int]:
    """The edits up to and including one turn that cost least, of equal ones the first by name, and the next state."""
    before, base = costs_before(turn, after)
    options = [(name, to) for name, cost, to in _edits(turn, after)[state] if cost == before[state] + base]
    if before[state] == INSERT + before[NEXT[state]]:
        options.append(("I", NEXT[state]))
    name, to = min(options)
    if name != "I":
        return name, to
    rest, to = _best(turn, after, to)
    return name + rest, to


def trace(turns: list[int], after: Costs, state: int) -> tuple[list[str], int]:
    """The best edits of each turn of a piece, and the state that they end in."""
    behind = []
    for turn in reversed(turns):
        behind.append(after)
        after = costs_before(turn, after)[0]
    out = []
    for turn, costs in zip(turns, reversed(behind)):
        names, state = _best(turn, costs, state)
        out.append(names)
    return out, state


def _pack(costs: Costs) -> int:
    return sum(c << 8 * s for s, c in enumerate(costs))


def _unpack(value: int) -> Costs:
    return tuple(value >> 8 * s & 255 for s in range(4))


def with_faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first ``fault`` of each turn: blank, duplicate, truncated or NULL.

    A duplicate has the role and text of a turn with a smaller number; copies with one number are told apart later.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("_at", F.coalesce("turn", F.lit(-2**63))).withColumn("_text", F.md5("text"))
    again = rows.groupBy("conv_id", "role", "_text").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")).where("_first < _last")
    a, b = rows.alias("a"), again.alias("b")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a._text") == F.col("b._text"))
    last = F.regexp_extract("text", f"([^{_SPACE}])[{_SPACE}]*+\\z", 1)
    fault = F.when(last == "", "blank").when(F.col("_at") > F.col("_first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return a.join(b, same, "left").select("a.conv_id", "turn", "a.role", "text", fault.alias("fault"))


_TEXT, _LONG = pa.string(), pa.int64()
_TURNS = pa.list_(pa.struct([("role", _TEXT), ("text", _TEXT)]))
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "numbers")
_PIECES = pa.schema([("conv_id", _LONG), ("piece", _LONG), ("codes", pa.binary()), ("turns", _TURNS), *((c, _LONG) for c in _COUNTS),
                     ("low", _LONG), ("high", _LONG), ("first", _TEXT), ("last", _TEXT), ("costs", _LONG), ("base", _LONG)])
_REPAIRED = pa.schema([("conv_id", _LONG), ("piece", _LONG), ("audit", _TEXT), ("turns", _TURNS), ("cost", _LONG),
                       *((c, _LONG) for c in _COUNTS), ("low", _LONG), ("high", _LONG)])


def _ddl(schema: pa.Schema) -> str:
    kinds = {_TEXT: "string", _LONG: "long", pa.binary(): "binary", _TURNS: "array<struct<role: string, text: string>>"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _run_back(codes: bytes, after: int) -> tuple[int, int]:
    """Costs before a piece, from those after it, and the constant left out of them."""
    costs, base = _unpack(after), 0
    for code in reversed(np.frombuffer(codes, np.int8).tolist()):
        costs, more = costs_before(code, costs)
        base += more
    return _pack(costs), base


def _cut(batches):
    """Pieces of ordered conversations: each lies within one conversation and one batch."""
    number, before = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        rows, out = batch.to_pylist(), []
        cuts = [i for i in range(len(rows)) if not i or rows[i]["conv_id"] != rows[i - 1]["conv_id"]]
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            own, codes = rows[a:b], []
            for r in own:
                if r["fault"] != "blank" and (r["conv_id"], r["turn"], r["role"], r["text"]) == before:
                    r["fault"] = "duplicate"
                before = r["conv_id"], r["turn"], r["role"], r["text"]
                codes.append(-1 if r["fault"] in ("blank", "duplicate") else 2 * INITIALS.get(r["role"][:1], 0) + (r["fault"] == "truncated"))
            packed = np.array(codes, np.int8).tobytes()
            costs, base = _run_back(packed, _pack(FINAL))
            initials, turns = [r["role"][:1] for r in own], [r["turn"] for r in own if r["turn"] is not None]
            out.append({"conv_id": own[0]["conv_id"], "piece": number, "codes": packed, "turns": own, "costs": costs, "base": base,
                        **{c: sum(r["fault"] == c for r in own) for c in _COUNTS[:3]},
                        "illegal": sum(x + y not in LEGAL for x, y in zip(initials, initials[1:])), "numbers": len(set(turns)),
                        "low": min(turns, default=None), "high": max(turns, default=None), "first": initials[0], "last": initials[-1]})
            number += 1
        yield pa.RecordBatch.from_pylist(out, _PIECES)


_LINKS = pa.schema([("conv_id", _LONG), ("piece", _LONG), ("codes", pa.binary()), ("after", _LONG), ("costs", _LONG), ("base", _LONG),
                    ("state", _LONG), ("end", _LONG)])


def _fix_up(links: DataFrame, given, used: str, run) -> DataFrame:
    """Run pieces again until each has used what its neighbour found; ``run`` updates a row from ``given``."""
    def again(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                if r["given"] != r[used]:
                    run(r)
            yield pa.RecordBatch.from_pylist(rows, _LINKS)

    while True:
        links = links.withColumn("given", given)
        if links.where(F.col("given") != F.col(used)).isEmpty():
            return links.drop("given")
        path = fresh_path(links.sparkSession, "conversations")
        links.mapInArrow(again, _ddl(_LINKS)).write.parquet(path)
        links = links.sparkSession.read.parquet(path)


def _run_costs(row: dict) -> None:
    row["after"] = row["given"]
    row["costs"], row["base"] = _run_back(row["codes"], row["given"])


def _run_state(row: dict) -> None:
    row["state"] = row["given"]
    row["end"] = trace(np.frombuffer(row["codes"], np.int8).tolist(), _unpack(row["after"]), row["given"])[1]


def _mend(batches):
    """Trace the edits of pieces whose costs after them and first states are known."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            edits, end = trace(np.frombuffer(r["codes"], np.int8).tolist(), _unpack(r["after"]), r["state"])
            at, left = r["state"], []
            for names, turn in zip(edits, r["turns"]):
                for name in names:
                    if name == "K":
                        at = INITIALS[turn["role"][:1]]
                        left.append(turn)
                    elif name != "D":
                        at = NEXT[at]
                        left.append({"role": ROLES[at], "text": turn["text"] if name == "R" else ""})
            while r["is_last"] and FINAL[end]:
                end = NEXT[end]
                edits.append("I")
                left.append({"role": ROLES[end], "text": ""})
            out.append(r | {"audit": "".join(edits), "turns": left})
        yield pa.RecordBatch.from_pylist(out, _REPAIRED)


def repair(rows: DataFrame) -> DataFrame:
    """Repaired conversations in pieces: conv_id, piece, audit (the edits in order), turns (role and text of what is left), cost,
    and what was found: turns that are blank, duplicate or truncated, illegal neighbours, numbers (different ones), low and high.

    The pieces of a conversation follow each other by ``piece``; their costs and counts add up. Reads conv_id, turn, role
    and text; other columns are left out. Turns without a number come first, those with one number in the order of role and
    text. NULL roles and texts count as one space, NULL conv_ids as one conversation. An edit is K (keep), R (make it a
    turn of the user or assistant), D (delete) or I (insert an empty turn). Blank and repeated turns are deleted. Of
    equally cheap edits the first by name count. An empty table gives no rows.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "conversations")
    ship_package(spark)
    # A long conversation is spread over tasks by ranges of its turns; equal turns stay together.
    turns = with_faults(rows).withColumn("_start", F.substring("text", 1, 32)).repartitionByRange("conv_id", "turn", "role", "_start")
    (turns.drop("_start").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_cut, _ddl(_PIECES)).write.parquet(path))
    pieces = spark.read.parquet(path)
    own = Window.partitionBy("conv_id")
    order = own.orderBy("piece")
    joints = pieces.drop("turns").withColumn("n", F.count("*").over(own)).where("n > 1").select(
        *("conv_id", "piece", "codes", "costs", "base"), F.lit(_pack(FINAL)).alias("after"), F.lit(-1).cast("long").alias("state"),
        F.lit(-1).cast("long").alias("end"), F.lag("piece").over(order).isNull().alias("is_first"), F.lead("piece").over(order).isNull().alias("is_last"),
        F.coalesce(~F.concat(F.lag("last").over(order), "first").isin(*LEGAL), F.lit(False)).cast("long").alias("broken"),
        F.coalesce(F.lag("high").over(order) == F.col("low"), F.lit(False)).cast("long").alias("shared"))
    path = fresh_path(spark, "conversations")
    joints.write.parquet(path)
    joints = spark.read.parquet(path)
    links = _fix_up(joints.select(*_LINKS.names), F.coalesce(F.lead("costs").over(order), F.lit(_pack(FINAL))), "after", _run_costs)
    links = _fix_up(links, F.coalesce(F.lag("end").over(order), F.lit(START)).cast("long"), "state", _run_state)
    known = links.select("piece", "after", "state", F.col("costs").alias("_costs"), F.col("base").alias("_base")).join(
        joints.select("piece", "is_first", "is_last", "broken", "shared"), "piece")
    first_cost = F.when(F.coalesce("is_first", F.lit(True)), F.coalesce("_costs", "costs").bitwiseAND(255)).otherwise(0)
    return pieces.join(known, "piece", "left").select(
        "conv_id", "piece", "codes", "turns", *_COUNTS[:3], (F.col("illegal") + F.coalesce("broken", F.lit(0))).alias("illegal"),
        (F.col("numbers") - F.coalesce("shared", F.lit(0))).alias("numbers"), "low", "high", F.coalesce("after", F.lit(_pack(FINAL))).alias("after"),
        F.coalesce("state", F.lit(START)).alias("state"), F.coalesce("is_last", F.lit(True)).alias("is_last"),
        (F.coalesce("_base", "base") + first_cost).alias("cost")).mapInArrow(_mend, _ddl(_REPAIRED))


def reports(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of ``conversations``: gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256, a digest of the repaired turns as lines of ``role:text``. Gaps are missing numbers between the lowest and highest.

    ``repaired`` comes from ``repair``. Conversations without turns have zeros, no edits and the digest of an empty text.
    A digest has to read a conversation in order, so its pieces pass one after another through one task.
    """
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", _LONG), ("gaps", _LONG), *((c, _LONG) for c in counts), ("audit", _TEXT), ("repaired_sha256", _TEXT)])

    def run(batches):
        def done():
            gaps = 0 if low is None else high - low + 1 - numbers
            return {"conv_id": conv, "gaps": gaps, **sums, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        conv, digest = None, None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if digest is None or r["conv_id"] != conv:
                    if digest is not None:
                        out.append(done())
                    conv, digest, audit, sums, numbers, low, high = r["conv_id"], hashlib.sha256(), [], dict.fromkeys(counts, 0), 0, None, None
                    mark = ""
                for turn in r["turns"]:
                    digest.update(f"{mark}{turn['role']}:{turn['text']}".encode())
                    mark = "\n"
                audit.append(r["audit"])
                sums = {c: n + r[c] for c, n in sums.items()}
                numbers, high = numbers + r["numbers"], r["high"] if r["high"] is not None else high
                low = r["low"] if low is None else low
            yield pa.RecordBatch.from_pylist(out, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([done()], schema)

    found = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(run, _ddl(schema)).alias("found")
    ids = conversations.select("conv_id").distinct().alias("ids")
    joined = ids.join(found, F.col("ids.conv_id").eqNullSafe(F.col("found.conv_id")), "left")
    return joined.select("ids.conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)),
                         F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
