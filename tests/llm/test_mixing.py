"""The mix of sources against plain resharing, on small made-up rows."""

import re

from barflow.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), set(names)
    left = sum(sizes.values())
    while free and left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(target[s] - most * sizes[s] for s in free if target[s] > most * sizes[s])
        full = {s for s in free if target[s] >= most * sizes[s]}
        target.update({s: most * sizes[s] for s in full})
        free -= full
    return target


def test_targets_sizes_and_repeats(spark):
    texts = {"a": [" one  two\tthree ", None, "", " \n ", "x " * 3], "b": ["w " * 9] * 400, "ü": ["v w"] * 300, "z": ["long " * 3000], None: ["é é q"] * 50}
    rows = [(s, t, "kept") for s, own in texts.items() for t in own]
    docs = spark.createDataFrame([(i if i % 90 else None, s, t, m) for i, (s, t, m) in enumerate(rows)], "doc_id long, source string, text string, mix string")
    got = mixing.with_copies(docs).collect()
    assert len(got) == len(rows) and mixing.with_copies(docs).exceptAll(mixing.with_copies(docs)).isEmpty()
    sizes = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in own) for s, own in texts.items()}
    targets = plain_targets(sizes)
    taken = dict.fromkeys(texts, 0)
    for r in got:
        assert r.mix["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.mix.source_size == sizes[r.source]
        assert abs(r.mix.target - targets[r.source]) < 1e-6 and 0 <= r.mix.copies <= 3
        taken[r.source] += r.mix["size"] * r.mix.copies
    assert abs(taken["b"] - targets["b"]) < 0.02 * targets["b"] and abs(taken["ü"] - targets["ü"]) < 0.05 * targets["ü"]
    assert taken["a"] == 3 * sizes["a"]  # a small source with a large weight is repeated as often as allowed
    assert mixing.mixture(docs).count() == sum(r.mix.copies for r in got)


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", " ")], "doc_id long, source string, text string")
    assert [(r.mix["size"], r.mix.target) for r in mixing.with_copies(docs).collect()] == [(0, 0.0)] * 2
    assert mixing.with_copies(docs.limit(0)).count() == 0
