"""Toxicity by a weighted grammar of clauses.

Words become symbols: insults, threats, people addressed, negations, verbs of speech, and the rest. Small
transducers then pass over the symbols of a clause and mark what each insult or threat means there: whether it
is negated, reported from someone else, or aimed at a person. Their composition is one machine. Labelled
documents give the insults and the weight of every kind of match, and a document's matches add up to its score.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.pretokens import PieceCodes
from barflow.llm.texts import buffer, slices, words
from barflow.session import ship_package

# Words of English, German, French and Spanish that give an insult or threat its sense.
THREATS = "kill murder hurt destroy töte töten umbringen vernichten tuer tuerai détruire frapper matar mataré destruir golpear"
TARGETS = "you your you're u du dich dir ihr euch tu te toi vous ton votre tú te ti usted ustedes tus"
NEGATIONS = "not never no isn't aren't don't nicht nie kein keine pas jamais aucun nunca jamás ningún"
SPEECH = "said says called wrote quoted claimed sagte nannte schrieb behauptete dit appelé écrit dijo llamó escribió"
INSULT, THREAT, TARGET, NEGATION, REPORT, PLAIN = "ITPNR."
CLASSES = {w: c for c, line in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, SPEECH)) for w in line.split()}
MARKS = [kind + mark for kind in (INSULT, THREAT) for mark in ("", "-", '"', '-"', "!", "-!", '"!', '-"!')]

Machine = dict[tuple, tuple]


def _matches(symbol: str) -> bool:
    return symbol[0] in (INSULT, THREAT)


def negation(reach: int = 2) -> Machine:
    """Mark insults and threats at most ``reach`` words after a negation with ``-``."""
    return {(state, s): (reach if s == NEGATION else max(state - 1, 0), s + "-" if _matches(s) and state else s)
            for state in range(reach + 1) for s in "ITPNR."}


def reported() -> Machine:
    """Mark insults and threats after a verb of speech with a quotation mark."""
    return {(state, s): (int(state or s == REPORT), s + '"' if _matches(s) and state else s)
            for state in (0, 1) for s in [*"ITPNR.", "I-", "T-"]}


def aimed() -> Machine:
    """Mark insults and threats after a word for the person addressed with ``!``."""
    return {(state, s): (int(state or s == TARGET), s + "!" if _matches(s) and state else s)
            for state in (0, 1) for s in [*"ITPNR.", "I-", "T-", 'I"', 'T"', 'I-"', 'T-"']}


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that gives what ``second`` makes of the output of ``first``."""
    states = {q for q, _ in second}
    return {((p, q), s): ((p2, second[q, out][0]), second[q, out][1]) for (p, s), (p2, out) in first.items() for q in states}


GRAMMAR = compose(compose(negation(), reported()), aimed())


def read_clause(symbols: str) -> list[str]:
    """The marked insults and threats of a clause."""
    state, out = ((0, 0), 0), []
    for s in symbols:
        state, mark = GRAMMAR[state, s]
        if _matches(mark):
            out.append(mark)
    return out


def bare(word: str) -> str:
    """Lower case, without signs around it."""
    word = word.lower()
    a, b = 0, len(word)
    while a < b and not word[a].isalnum():
        a += 1
    while b > a and not word[b - 1].isalnum():
        b -= 1
    return word[a:b]


def terms(word: str) -> list[str]:
    """What can be learned from a word: its beginnings of three to seven letters, and the whole of a longer one.

    Clean words may begin like a long insult; then only the whole word tells them apart.
    """
    return [word[:n] for n in range(3, min(len(word), 7) + 1)] + [word] * (len(word) > 7)


def learn_insults(labelled: DataFrame) -> list[str]:
    """Words and beginnings of words that mark toxic documents; ``labelled`` has doc_id, text and toxic.

    One counts if toxic documents hold it more often than chance allows among as many terms as are equally
    frequent. Beyond the rarest these are few, so insults of a language with few documents count too. They are
    taken by how many documents they help to explain, and three explain a document, so that words which merely
    stand beside insults are not learned. Of texts that begin or end alike one counts, as copies repeat all their words.
    """
    labelled = labelled.select("doc_id", "text", "toxic")
    for side in (F.left, F.right):
        row = F.struct("doc_id", "text")
        labelled = labelled.groupBy(side(F.col("text"), F.lit(200)).alias("side"), "toxic").agg(F.min_by(row, "doc_id").alias("row")).select("row.*", "toxic")

    def run(batches):
        toxic, clean = defaultdict(set), Counter()
        for batch in batches:
            for doc, text, label in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
                own = {t for w in {bare(w) for w in (text or "").split()} for t in terms(w)}
                if label:
                    for t in own:
                        toxic[t].add(doc)
                else:
                    clean.update(own)
        both = sorted(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(both, pa.string()), pa.array([sorted(toxic.get(t, ())) for t in both], pa.list_(pa.int64())),
                                          pa.array([clean[t] for t in both], pa.int64())], ["term", "docs", "clean"])

    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return []
    share = counts[1] / (counts[0] + counts[1])
    counted = (labelled.mapInArrow(run, "term string, docs array<long>, clean long").groupBy("term")
               .agg(F.flatten(F.collect_list("docs")).alias("docs"), F.sum("clean").alias("clean")).persist())
    try:
        held_by = (F.size("docs") + F.col("clean")).alias("n")
        tested = {r["n"]: r["count"] for r in counted.groupBy(held_by).count().where("n >= 5").collect()}
        # The chance that all of n holders are toxic is share^n; this many terms would be learned by mere chance.
        least, by_chance = 5, sum(count * share**n for n, count in tested.items())
        while by_chance > 0.2:
            by_chance -= tested.get(least, 0) * share**least
            least += 1
        found = counted.where((F.size("docs") >= least) & (F.col("clean") * 50 <= F.size("docs"))).collect()
    finally:
        counted.unpersist()
    holders, needed, out = {r["term"]: r["docs"] for r in found}, defaultdict(lambda: 3), []
    while holders:
        gain = {t: sum(needed[d] > 0 for d in docs) for t, docs in holders.items()}
        best = max(gain, key=lambda t: (gain[t], len(t), t))
        if gain[best] < least:
            break
        out.append(best)
        for d in holders[best]:
            needed[d] -= 1
        holders = {t: d for t, d in holders.items() if not t.startswith(best) and not best.startswith(t)}
    return out


def _symbols(insults: list[str]):
    known = set(insults)

    def encode(pieces: list[bytes]) -> list[list[int]]:
        out = []
        for piece in pieces:
            word = piece.decode()
            plain = bare(word)
            symbol = INSULT if any(t in known for t in terms(plain)) else CLASSES.get(plain, PLAIN)
            out.append([ord(symbol) | 128 * (word[-1] in ".!?;:")])
        return out
    return encode


def matches(docs: DataFrame, insults: list[str]) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``counts``: how often each of ``MARKS`` matches in the text."""
    others = [f for f in docs.schema.fields if f.name not in ("text", "counts")]

    def run(batches):
        code = PieceCodes(_symbols(insults))
        for batch in slices(batches):
            data, offsets = buffer(batch.column("text"))
            starts, ends, per_text = words(data, offsets)
            coded, _ = code(data, starts, ends)
            # A clause ends with its sign, at a line feed, and with the text.
            last = (coded >= 128) | (np.append(data, 10)[ends] == 10)
            last[per_text[per_text > 0] - 1] = True
            clause = np.cumsum(last) - last
            letters = (coded & 127).astype(np.uint8)
            counts = np.zeros((batch.num_rows, len(MARKS)), np.int32)
            for c in np.unique(clause[(letters == ord(INSULT)) | (letters == ord(THREAT))]).tolist():
                a, b = np.searchsorted(clause, [c, c + 1])
                row = np.searchsorted(per_text, a, "right") - 1
                for mark in read_clause(letters[a:b].tobytes().decode()):
                    counts[row, MARKS.index(mark)] += 1
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(MARKS), pa.int32()), pa.array(counts.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), lists], [*(f.name for f in others), "counts"])

    ship_package(docs.sparkSession)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "counts array<int>"])
    return docs.select(*(f"`{f.name}`" for f in others), "text").mapInArrow(run, schema)


def learn_weights(counts: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of all kinds of matches, and of none, by logistic regression.

    They are drawn to prior weights, which stand for kinds that the labelled rows lack: a negated or reported
    insult weighs less than a plain one, an aimed one more.
    """
    prior = np.array([3 - 2 * ("-" in m) - 2 * ('"' in m) + ("!" in m) for m in MARKS] + [-3.0])
    prior[:-1] -= [2.5 * (m[0] == THREAT) for m in MARKS]  # words of threats have harmless uses
    x, weights = np.column_stack([np.minimum(counts, 3), np.ones(len(counts))]), prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + (weights - prior) * 0.3
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)) * 0.3
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = 10_000) -> tuple[list[str], np.ndarray]:
    """Insults and weights from at most ``fit_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with NULL in either are left out.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").persist()
    try:
        insults = learn_insults(sample)
        rows = matches(sample, insults).select("counts", "toxic").toArrow()
    finally:
        sample.unpersist()
    counts = np.array(rows["counts"].to_pylist(), np.float64).reshape(-1, len(MARKS))
    return insults, learn_weights(counts, rows["toxic"].to_numpy().astype(np.float64))


def toxicity(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``counts`` of matches and ``score`` from 0 to 1.

    Texts without matches, NULL and empty ones too, share the lowest usual score. Repeated rows each get a row.
    """
    insults, weights = model
    total = F.lit(float(weights[-1]))
    for k, w in enumerate(weights[:-1]):
        total = total + F.least(F.col("counts")[k], F.lit(3)) * float(w)
    return matches(docs, insults).withColumn("score", 1 / (1 + F.exp(-total)))
