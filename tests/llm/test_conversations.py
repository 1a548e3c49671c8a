"""Repaired conversations against a plain search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from barflow.llm import conversations

NAMES = {"u": "user", "a": "assistant"}
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(turns):
    """Cheapest edits by trying them in the order of cost and name."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not marks else "d" if (role, text) in seen else "" if marks[-1] in ".!?" else "t")
        seen.add((role, text))
    numbers, initials = {t for t, _, _ in turns} - {None}, [r[:1] for _, r, _ in turns]
    counts = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
              sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
    done, ahead = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, last, left = heapq.heappop(ahead)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return *counts, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()
        for to in set(AFTER[last]) & set(NAMES):
            heapq.heappush(ahead, (cost + 5, audit + "I", i, to, (*left, f"{NAMES[to]}:")))
            if i < len(turns) and faults[i] not in ("b", "d"):
                heapq.heappush(ahead, (cost + 1 + 5 * (faults[i] == "t"), audit + "R", i + 1, to, (*left, f"{NAMES[to]}:{turns[i][2]}")))
        if i < len(turns):
            heapq.heappush(ahead, (cost + 2, audit + "D", i + 1, last, left))
            if faults[i] not in ("b", "d") and initials[i] in set(AFTER[last]):
                heapq.heappush(ahead, (cost + 5 * (faults[i] == "t"), audit + "K", i + 1, initials[i], (*left, ":".join(turns[i][1:]))))


@pytest.mark.parametrize("size", ["10000", "3"])  # with three turns a batch, long conversations fall into many pieces
def test_repairs_cost_least(spark, size):
    rng = random.Random(11)
    # Made-up turns: odd roles, repeated and missing numbers, NULLs.
    rows = [(rng.randrange(40) if i % 3 else 99, rng.choice([None, *range(-3, 60)]), rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]),
             rng.choice(["Hello.", "Yes!", "no", " \n", "", None, f"What {i}?", f"Text {i}. "])) for i in range(400)]
    rows += [(7, 1, "user", "Same.")] * 5 + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Ho.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    ids = frame.select("conv_id").unionByName(spark.createDataFrame([(1000,)], "conv_id long"))
    want = defaultdict(list, {1000: []})
    for conv, *turn in rows:
        want[conv].append(tuple(turn))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        got = {r[0]: tuple(r)[1:] for r in conversations.reports(conversations.repair(frame), ids).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {conv: plain(turns) for conv, turns in want.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair(none).count() == 0 and conversations.reports(conversations.repair(none), none).count() == 0
