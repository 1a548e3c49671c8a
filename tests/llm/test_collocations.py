"""Phrases against plain counts, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from barflow.llm import collocations


def plain(docs, most, least, most_words=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * found[p[i:i + k]]}
        rows = []
        for p in long.keys() - inside:
            score, cut = min((2000000 * long[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -long[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "of", "é", "x" * 300, "co op", "Hot", "dog"]
    docs = [(None, "en"), ("", None), (" . ,\t", "en"), ("the " * 500, "en")]
    docs += [(rng.choice([" ", "  ", "\t"]).join(rng.choices([*words, "new york city", "hot dog", "hot dog,", "\n"], k=rng.choice([3, 80]))), rng.choice(["en", "de", None])) for _ in range(120)]
    docs += docs[-20:]
    frame = spark.createDataFrame([(t, lang, 7, "b") for t, lang in docs], "text string, lang string, n int, phrase string").repartition(5)
    for power in (26, 9):  # with few counters nearly all are shared, which must not change the result
        got = collocations.collocations(frame, most=40, least=12, power=power)
        assert sorted(tuple(r) for r in got.collect()) == plain(docs, 40, 12)
    assert collocations.collocations(frame.limit(0)).count() == 0
