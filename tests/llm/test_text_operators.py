"""Text operators against plain versions, on small made-up rows: NULL, empty, tiny, repeated and long texts."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barflow.llm import byte_pairs, kneser_ney, packing, quality, search, sharding, simhash, suffixes, token_files, toxicity
from barflow.llm.texts import buffer, distinct, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, start long, bits string"  # two names that operators use themselves


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "beta's", "Gamma", "d漢字", "été", "12", "x!", "\n", "  ", "omega", "the", "of"]
    out = [None, "", " \n\t ", "one", "one two", "é" * 60, "ab" * 200]
    out += [" ".join(rng.choices(words, k=rng.choice([5, 60, 400]))) for _ in range(25)]
    out += [out[10], out[11] + " end", out[12][:150] + " new words " + out[13][:170], "word " * 3000]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "en"][i % 2], i, "b") for i, t in texts.items()], SCHEMA)


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_packing_puts_every_id_in_one_place(docs, texts):
    tk = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = {d: [*tk.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    pieces = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=64)
    got, places = {d: {} for d in texts}, []
    for r in pieces.collect():
        got[r.doc_id][r.start] = ids_of(r.ids)
        places += range(r.sequence_id * 64 + r.offset, r.sequence_id * 64 + r.offset + r.length)
        assert r.offset + r.length <= 64 and r.doc_tokens == len(want[r.doc_id])
    assert {d: sum((v for _, v in sorted(x.items())), []) for d, x in got.items()} == want
    assert sorted(places) == list(range(sum(map(len, want.values()))))
    assert {len(r.ids) for r in packing.sequences(pieces, 64).collect()} == {256}


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), f"file://{tmp_path}/files")
    tk, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for r in sorted(token_files.read_token_files(spark, f"file://{tmp_path}/files").collect()):
        want = [*tk.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, ids_of(r.ids)) == (start, want)
        start += len(want)


def test_token_files_code_every_document_once(spark, docs, texts, tmp_path, monkeypatch):
    coded, encode = spark.sparkContext.accumulator(0), token_files.encode_ranks

    def counting(values):
        coded.add(1)
        return encode(values)

    monkeypatch.setattr(token_files, "encode_ranks", counting)
    monkeypatch.setattr(token_files, "PART_IDS", 50)
    path = f"file://{tmp_path}/files"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    token_files.write_token_files(rows, tokenizer("byte_bpe_50k.json"), path)
    assert coded.value == len(texts) + 1
    ranges = spark.read.parquet(f"{path}/documents").groupBy("task").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    ranges = sorted((r.task, r.low, r.high) for r in ranges.collect())
    assert len(ranges) > 2 and all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))
    assert [r.start for r in token_files.read_token_files(spark, path).where("doc_id is null").collect()] == [0]


def test_rank_code_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert token_files.decode_ranks(*token_files.encode_ranks(values), len(values)).tolist() == values.tolist()


def test_word_shards_do_not_grow_with_shuffles(spark, docs):
    usual, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        assert byte_pairs.word_shards(docs) == max(byte_pairs.SHARDS, 4 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_distinct_hashes():
    rng = np.random.default_rng(3)
    spread = rng.integers(0, 2**63, 40, dtype=np.uint64)
    close = np.array([7, 3, 7, 5, 2**63 + 1, 2**63, 3], np.uint64)  # equal but for their lowest bits
    for keys in (spread[:0], spread[rng.integers(0, 40, 500)], close):
        for got, want in zip(distinct(keys), np.unique(keys, return_index=True, return_inverse=True)):
            assert got.tolist() == want.tolist()


@pytest.mark.parametrize("remembered", [3, byte_pairs.KNOWN])
def test_byte_pairs_match_the_library(docs, texts, remembered):
    ranks = byte_pairs.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, tokenizer("byte_bpe_50k.tiktoken"), remembered), tokenizer("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: (ids_of(r.ids), bytes(r.decoded)) for r in rows} == {
        d: (plain.encode_ordinary(t or ""), (t or "").encode()) for d, t in texts.items()}


@pytest.mark.parametrize("frequent", [1, 10_000])
def test_repeats_match_a_plain_search(docs, texts, frequent):
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs, frequent=frequent).collect()}
    seen = set()
    for d, text in texts.items():
        raw = (text or "").encode()
        gone = set()
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i:i + 100])
        assert got[d] == bytes(b for i, b in enumerate(raw) if i not in gone), d


def test_of_repeated_rows_one_keeps_its_text(spark):
    text = "".join(random.Random(9).choices("abcdefghij", k=3000))
    rows = spark.createDataFrame([(7, text)] * 2 + [(8, "short")], "doc_id long, text string").repartitionByRange(3, F.monotonically_increasing_id())
    for frequent in (1, 10_000):
        kept = sorted(len(r.kept) for r in suffixes.remove_repeats(rows, frequent=frequent).collect() if r.doc_id == 7)
        assert kept == [0, 3000]


def test_long_words_made_to_collide_stay_apart(spark):
    """Two words of the letters a and b, each the other with letters swapped, whose sums of powers are equal modulo 2^64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate({97: 98, 98: 97})]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    assert {r.doc_id: r.decoded.decode() for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()} == dict(enumerate(texts))
    tk = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = {d: [] for d in range(2)}
    for r in packing.pack(docs, tokenizer("word_bpe_49k.json")).orderBy("doc_id", "start").collect():
        got[r.doc_id] += ids_of(r.ids)
    assert got == {d: [*tk.encode(t, add_special_tokens=False).ids, 1] for d, t in enumerate(texts)}


def test_cuts_keep_replacement_characters_of_the_text(spark):
    """Made-up texts: é and è share their first byte, so the repeated run ends within a character."""
    passage = "".join(random.Random(2).choices("abcdefghij", k=150))
    docs = spark.createDataFrame([(1, passage + "é one", 5), (2, "own \ufffd sign " + passage + "è two \ufffd", 6)], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.text, r.kept) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: (passage + "é one", 5), 2: ("own \ufffd sign  two \ufffd", 6)}


def test_xxh64_matches_the_library():
    data = np.random.default_rng(1).integers(0, 256, 500, np.uint8)
    ends = np.arange(0, 500, 7)
    assert simhash.xxh64(data, np.zeros(len(ends), np.int64), ends, 42).tolist() == [
        xxhash.xxh64_intdigest(data[:e].tobytes(), 42) for e in ends]


def test_fingerprints_link_all_that_are_close(docs):
    rows = simhash.near_duplicates(docs).collect()
    name = {r.doc_id: r.doc_id for r in rows}
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    for _ in name:
        for a in name:
            for b in name:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    name[a] = name[b] = min(name[a], name[b])
    assert {r.doc_id: r.component_id for r in rows} == name and prints[0] == prints[1] == 0


def test_fingerprints_match_plain_votes(docs, texts):
    for r in simhash.fingerprints(docs, 3).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        assert r.fingerprint % 2**64 == sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)), r.doc_id


def test_large_groups_are_linked_by_finer_blocks():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 2**16, 9000, np.uint64))
    edges = list(simhash.links(prints, np.zeros(len(prints), np.uint64), 3, 2**16 - 1))
    assert all(np.isin(np.append(a, b), prints).all() for a, b in edges) and len(np.unique(np.concatenate([x[0] for x in edges]))) == len(prints) - 1


def test_search_is_exact_and_ties_go_to_small_ids(spark):
    rows = [(1, "red red fox"), (2, "fox"), (3, "fox"), (4, None), (5, "blue whale"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = search.search(docs, docs.where("doc_id in (2, 4, 5)"), k=2).collect()
    assert sorted((r.query_id, r.rank, r.doc_id) for r in got) == [(2, 1, 2), (2, 2, 3), (5, 1, 5)]


def test_search_scores_few_documents_in_full(spark, monkeypatch):
    rng = random.Random(3)
    common, rows = [f"c{i}" for i in range(60)], []
    for i in range(2000):
        rows.append((i, " ".join(rng.choices(common, k=40) + [f"r{rng.randrange(400)}"])))
    index = search.build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert len(index) == 1
    scored, score = [], search.Shard._scores
    monkeypatch.setattr(search.Shard, "_scores", lambda self, docs: (scored.append(len(docs)), score(self, docs))[1])
    shard = search.Shard(index[0].asDict(), 41.0)
    for first in range(0, len(shard.terms), 40):
        terms = shard.terms[first:first + 40]
        best = shard.search(terms, np.linspace(0.1, 3, len(terms)), 10)
        shard.weight[first:first + 40] = np.linspace(0.1, 3, len(terms))
        every = score(shard, np.arange(2000))
        shard.weight[:] = 0
        assert best == sorted((-s, i) for i, s in enumerate(every.tolist()) if s > 0)[:10]
    assert max(scored) < 100  # the best ten, those that tie with them, and a few that start the threshold


def test_search_matches_plain_scores_over_many_blocks(spark, monkeypatch):
    rng = random.Random(12)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(3000)]
    rows = [(i or None, " ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 90])))) for i in range(700)] + [(900, None), (901, "only here")]
    rows += [(1000 + i, rows[i][1]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    counts = {d: Counter(WORD.findall(t or "")) for d, t in rows}
    size, df = {d: sum(c.values()) for d, c in counts.items()}, Counter(w for c in counts.values() for w in c)
    mean, n = sum(size.values()) / len(rows), len(rows)
    queries = docs.where("doc_id is null or doc_id % 40 = 0 or doc_id > 899")
    monkeypatch.setattr(search, "PAIRS", 500)  # several rounds
    got = {}
    for r in search.search(docs, queries.unionByName(queries), k=7).collect():  # each query twice
        got.setdefault(r.query_id, {})[r.rank] = (r.doc_id, round(r.score, 7))
    for q in [r.doc_id for r in queries.collect()]:
        scores = []
        for d, c in counts.items():
            score = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * size[d] / mean)) for w in counts[q] if w in c)
            if score > 0:
                scores.append((-round(score, 7), -1 if d is None else d))
        want = {i: (None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(scores)[:7], 1)}
        assert got.get(q, {}) == pytest.approx(want) if not want else all(
            got[q][i][0] == d and abs(got[q][i][1] - s) < 1e-6 for i, (d, s) in want.items()) and len(got[q]) == len(want), q


def test_a_later_run_edits_the_map(spark, tmp_path):
    path = f"file://{tmp_path}/maps"
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(3000)], "doc_id long, text string")
    slots = [{r.doc_id: r.shard for r in sharding.shard(own, n, 256, path).collect()} for own, n in ((docs, 4), (docs, 4), (docs, 5))]
    assert sharding.latest_version(spark, path) == 1 and slots[0] == slots[1]
    moved = [d for d in slots[0] if slots[0][d] != slots[2][d]]
    assert {slots[2][d] for d in moved} == {4} and len(moved) < 900
    load = Counter()
    for d, s in slots[2].items():
        load[s] += d % 97 + 1
    assert max(load.values()) < 1.05 * min(load.values())


def test_shards_are_even_and_gapless(docs, texts):
    by = {}
    for r in sharding.shard(docs, 3).collect():
        by.setdefault(r.shard, []).append(r.place)
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert all(sorted(p) == list(range(len(p))) for p in by.values())
    sizes = {s: s % 7 + 1 for s in range(100)}
    old = sharding.assign(sizes, 4, 100)
    new = sharding.rebalance(old, sizes, 5)
    load = [sum(sizes[s] for s in new if new[s] == k) for k in range(5)]
    assert max(load) - min(load) <= 7 and sum(old[s] != new[s] for s in old) < 40


def test_text_counts_match_plain_ones(texts):
    own = [*texts.values(), "a b\n\na b\n #$ \na b c a b c", "\n"]
    got = quality.text_counts(pa.array(own, pa.string()))
    for i, text in enumerate(own):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert tuple(int(got[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)), i


def test_letter_grams_run_on_across_words():
    own = ["a bb ccc dddd in 2027\nI a", "", "x", "of it\tis é", None]
    data, offsets = buffer(pa.array(own))
    starts, ends, per_text = words(data, offsets)
    grams, size = kneser_ney.word_grams(data, starts, ends)
    across, _ = kneser_ney.joint_grams(kneser_ney.joints(data, starts, ends, per_text, True))
    expected = Counter()
    for text in filter(None, own):
        line = b"    " + re.sub(rb"\d", b"0", re.sub(rb"\s", b" ", text.encode())) + b" "
        expected.update(line[i:i + 5] for i in range(len(line) - 4))
    assert Counter(int(g).to_bytes(5, "big") for g in [*grams, *across]) == expected and size.sum() == len(grams)


def test_order_of_words_counts_for_perplexity(spark):
    """Made-up words, which follow each other in a fixed order but for one text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(120)]
    turned = [(i, " ".join(vocabulary[i:] + vocabulary[:i]), "en") for i in range(60)]
    docs = spark.createDataFrame([*turned, (60, " ".join(rng.sample(vocabulary, 120)), "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.perplexity_rules(docs).collect()}
    assert got[60].perplexity > 1.2 * max(got[i].perplexity for i in range(60)) and not got[60].kept


def test_repeated_words_read_unlike_trusted_text(spark):
    """Made-up words; the odd text repeats the start of a sentence."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(200)]
    def sentence():
        return " ".join(rng.choices(vocabulary, k=8)).capitalize() + "."
    rows = [(i, " ".join(sentence() for _ in range(12)), "en") for i in range(200)] + [(200, " ".join([vocabulary[0].capitalize()] * 90), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    accepted = {r.doc_id: r.accepted for r in quality.trusted_text_classifier(docs, labels).collect()}
    assert all(accepted[i] for i in range(200)) and not accepted[200]


def test_all_trusted_texts_teach_models_and_set_thresholds(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"plain words number {i} and more", "en") for i in range(40)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 30), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    taught, usual, train, judged = [], [], quality.train, quality.judged
    monkeypatch.setattr(quality, "train", lambda own, joined: (taught.extend(r.doc_id for r in own.collect()), train(own, joined))[1])
    monkeypatch.setattr(quality, "judged", lambda scored, which, reach: (usual.extend(r.doc_id for r in scored.where(which).collect()), judged(scored, which, reach))[1])
    assert quality.trusted_text_classifier(docs, labels).count() == 40
    assert sorted(taught) == sorted(usual) == list(range(30))


def test_every_trusted_text_teaches_however_many_there_are(spark):
    """Made-up words."""
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(60)), "en") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    few, many = ({r.doc_id: (r.perplexity, r.accepted) for r in quality.trusted_text_classifier(docs, labels, sent_ids=n).collect()} for n in (1000, 5))
    assert len(few) == 80 and few == many


def test_rules_count_and_odd_texts_go(spark):
    rng = random.Random(3)
    clean = [" ".join("".join(rng.choices(["ta", "ri", "no", "ke"], k=rng.randrange(1, 4))) for _ in range(90)) for _ in range(60)]
    rows = [(i, t, None) for i, t in enumerate([*clean, " ".join(f"%{k}Q#{k}Z" for k in range(90)), "a b c a b c", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.perplexity_rules(docs).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in (60, 61, 62))
    assert (got[61].n_repeat_words, got[61].n_words, got[62].n_words) == (6, 6, 0) and got[60].n_symbols == 180
    labels = spark.createDataFrame([(i, 1) for i in range(55)], "doc_id long, quality int")
    accepted = {r.doc_id: r.accepted for r in quality.trusted_text_classifier(docs, labels).collect()}
    assert all(accepted[i] for i in range(60)) and not accepted[60] and accepted[62]


def test_signs_after_a_seventh_of_the_words_are_odd(spark):
    """Made-up words; one text has table signs after some of them."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=200)), "en") for i in range(200)]
    for k in range(1, 31):
        rows.append((200 + k, " ".join(w + "|" * (n < k) for n, w in enumerate(rng.choices(vocabulary, k=200))), "en"))
    got = {r.doc_id: r.kept for r in quality.perplexity_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i in range(200)) and not got[230]


def test_clauses_are_read_with_their_context():
    assert toxicity.read_clause("P.I") == ["I!"] and toxicity.read_clause("N.I") == ["I-"] and toxicity.read_clause("R..I") == ['I"']
    assert toxicity.read_clause("N...I") == ["I"] and toxicity.read_clause("..P") == []


def test_toxicity_learns_insults_from_labels(spark):
    """Made-up words stand for insults."""
    rng = random.Random(4)
    def text(toxic):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
        return " ".join([*words[:20], *(["zorkle"] if toxic else []), *words[20:]])
    rows = [(i, text(i % 5 == 0)) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(250, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(200, 300)) and scores[300] == scores[301] < 0.5


def test_long_insults_are_told_from_clean_words_that_begin_alike(spark):
    """Made-up words stand for insults."""
    rng = random.Random(6)
    rows = []
    for i in range(200):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
        rows.append((i, " ".join([*words[:20], "zorklemander" if i % 5 == 0 else "zorklemast", *words[20:]]), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.learn_insults(labelled) == ["zorklemander"]
    found = toxicity.matches(labelled.select("doc_id", "text"), ["zorklemander"]).collect()
    assert all(sum(r.counts) == (r.doc_id % 5 == 0) for r in found)


def test_insults_of_a_rare_language_are_learned(spark):
    """Made-up words stand for two languages and their insults."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        rare, toxic = i % 10 == 0, i % 5 == 0 if i % 10 else i % 60 == 0
        words = ["".join(rng.choices("uvwxyz" if rare else "abcdefghij", k=6)) for _ in range(40)]
        rows.append((i, " ".join([*words, *([["zorkle", "mimpel"][rare]] if toxic else [])]), int(toxic)))
    assert sorted(toxicity.learn_insults(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))) == ["mimpel", "zorkle"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokenizer("byte_bpe_50k.tiktoken")
    for out in (packing.pack(none, tokenizer("word_bpe_49k.json")), byte_pairs.encode(none, path), simhash.near_duplicates(none),
                suffixes.remove_repeats(none), search.search(none, none), sharding.shard(none), quality.perplexity_rules(none),
                quality.trusted_text_classifier(none, labels), toxicity.toxicity(none, toxicity.train(none, labels))):
        assert out.count() == 0
