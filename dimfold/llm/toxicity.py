"""Toxicity scores from a weighted grammar over clauses.

Texts are read by composed finite-state transducers. The first marks terms: insults and
threats with learned weights, addressed persons, negations and verbs of reported speech.
The second walks the marks of one clause and weighs each insult or threat by what came
before it: an addressed target raises it, a negation or a report damps it. A text is
scored on its clauses, and labelled rows fit how much each kind of match counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that start the grammar, by the mark they carry.
TARGETS = "you your you're du dich dir dein ihr tu toi ton ta vous usted ustedes ti".split()
NEGATIONS = "not never don't isn't aren't nicht kein keine nie pas jamais nunca jamás tampoco".split()
REPORTS = "said says called wrote quoted sagte nannte schrieb disait appelait écrit dijo llamó escribió".split()
THREATS = "kill hurt destroy murder töten umbringen tuer frapper matar golpear".split()

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
MIN_STEM, MAX_STEM = 4, 8
HELD_STEMS = 200_000
# A term is at least e ** 4, about 55 times, as frequent in toxic texts.
MIN_ODDS = 4.0
INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)
# (state before, mark) -> state after. States: neutral, addressed, negated, reported.
NEUTRAL, ADDRESSED, NEGATED, REPORTED = range(4)
TRANSITIONS = {(state, mark): {TARGET: max(state, ADDRESSED), NEGATION: max(state, NEGATED), REPORT: REPORTED}.get(mark, state)
               for state in range(4) for mark in range(5)}
FEATURES = 2 * 4 + 2
# What a mark counts in each state, relative to a plain insult, before the labels adjust it. A
# threat needs someone it is meant for; negation and report take most of the weight away.
FACTORS = np.array([1.0, 1.2, 0.3, 0.3, 0.0, 1.0, 0.3, 0.3])
# Labels must speak clearly before a single state leaves its factor.
STATE_PENALTY = 300.0


@dataclass(frozen=True)
class Grammar:
    """Learned terms with their weights and the weights of the matched-clause features."""

    terms: dict[str, float]
    weights: tuple[float, ...]


def _stems(text: str) -> set[str]:
    """Beginnings of the text's words, and whole words marked by a closing space."""
    words = {w for w in WORD.findall(text.lower()) if len(w) >= MIN_STEM}
    return {w[:k] for w in words for k in range(MIN_STEM, min(len(w), MAX_STEM) + 1)} | {f"{w} " for w in words}


def _automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
    """The term transducer: each term with (length, mark, weight); ' ' bounds a whole word."""
    machine = ahocorasick.Automaton()
    threat = float(np.mean(list(terms.values()))) if terms else MIN_ODDS
    for mark, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)):
        for w in words:
            machine.add_word(f" {w} ", (len(w) + 2, mark, threat))
    for term, weight in terms.items():
        machine.add_word(f" {term}", (len(term) + 1, INSULT, weight))
    machine.make_automaton()
    return machine


def _clause_scores(marks: list[tuple[int, int, int, float]]) -> np.ndarray:
    """Summed weight of a clause's insults and threats by the state they were met in.

    Marks are (first and last character, kind, weight). A threat is addressed by a target
    right before or after it ("kill you"); one elsewhere in the clause does not count.
    """
    state, out = NEUTRAL, np.zeros(8)
    edges = {edge for first, last, mark, _ in marks if mark == TARGET for edge in (first, last)}
    for first, last, mark, weight in marks:
        if mark == INSULT:
            out[state] += weight
        elif mark == THREAT:
            out[4 + (max(state, ADDRESSED) if first in edges or last in edges else NEUTRAL)] += weight
        else:
            state = TRANSITIONS[state, mark]
    return out


def _features(text: str, machine: ahocorasick.Automaton) -> np.ndarray:
    """Strongest clause by kind and state, number of scoring clauses, and a constant."""
    out, clauses = np.zeros(FEATURES), 0
    # One space on each side of every word, so that a term's edge is a word's edge.
    flat = re.sub(r"[^\w'.!?;:\n]+", " ", text.lower())
    flat = " " + re.sub(r"([.!?;:\n]+)", r" \1 ", flat) + " "
    best: dict[int, tuple[int, int, int, float]] = {}
    for end, (length, mark, weight) in machine.iter(flat):
        start = end - length + 1
        if start not in best or (mark == INSULT and weight > best[start][3]):
            best[start] = (start, end, mark, weight)
    if any(m[2] in (INSULT, THREAT) for m in best.values()):
        marks = [best[k] for k in sorted(best)]
        ends = [m.start() for m in CLAUSE_END.finditer(flat)]
        clause = np.searchsorted(ends, [m[0] for m in marks])
        for c in np.unique(clause):
            scores = _clause_scores([m for m, k in zip(marks, clause, strict=True) if k == c])
            if scores.any():
                out[:8] = np.maximum(out[:8], scores)
                clauses += 1
    out[8], out[9] = np.log1p(clauses), 1.0
    return out


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of texts per stem and label, passed on whenever many are held."""
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        keys = list(counts)
        out = pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                                          pa.array(list(counts.values()), pa.int64())], names=["stem", "toxic", "texts"])
        counts.clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts.update((stem, toxic) for stem in _stems(text))
            if len(counts) > HELD_STEMS:
                yield passed_on()
    yield passed_on()


def _distinct_terms(terms: dict[str, float]) -> dict[str, float]:
    """One term per chain of terms that begin with each other.

    A beginning gives way to a longer term that occurs as often, so that "path" does not
    stand for "pathetic"; other longer terms give way to the beginning that covers them.
    """
    longer = {t[:k] for t, w in terms.items() for k in range(MIN_STEM, len(t)) if w >= terms.get(t[:k], np.inf) - 0.1}
    kept = {t: w for t, w in terms.items() if t not in longer}
    return {t: w for t, w in kept.items() if not any(kept.get(t[:k], -1) >= w - 0.5 for k in range(MIN_STEM, len(t)))}


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the features by logistic regression with Newton's method.

    All clause features share one base weight times their factor, and each has a small shift
    of its own. A state that the labels hardly show so keeps the weight that the grammar
    gives it. An addressed insult never counts less than a bare one, nor a negated or
    reported one more.
    """
    z = np.column_stack([x[:, :8] @ FACTORS, x])
    w, ridge = np.zeros(z.shape[1]), np.r_[1.0, np.full(8, STATE_PENALTY), 1.0, 1e-3]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    weights = np.r_[w[0] * FACTORS + w[1:9], w[9:]]
    bare = weights[NEUTRAL]
    weights[ADDRESSED] = max(weights[ADDRESSED], bare)
    weights[[NEGATED, REPORTED]] = np.minimum(weights[[NEGATED, REPORTED]], bare)
    return weights


def learn_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_rows: int = 6_000) -> Grammar:
    """Learn insulting terms and the weights of the grammar from labelled texts.

    A term is a word or a beginning of words that occurs in toxic texts far more often than
    chance allows, given how many terms are tried. ``max_rows`` bounds (in expectation) the
    labelled rows used, chosen by a hash of their id; toxic and other rows fill half each,
    and are weighted back by the constant. Rows with a null id, text or label are not
    used. Without usable labels the grammar knows only threats and scores low.
    """
    known = (labels.select(F.col(id_col).alias("row"), F.col(label_col).cast("int").alias("toxic")).filter("row IS NOT NULL AND toxic IN (0, 1)")
             .groupBy("row").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(1.0, max_rows / 2 / max(1, totals.get(k, 0))) for k in (0, 1)}
    limit = F.when(F.col("toxic") == 1, F.lit(share[1])).otherwise(F.lit(share[0]))
    # At most about max_rows ids, which bounds the broadcast.
    chosen = F.broadcast(known.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < limit * (1 << 30)))
    sample = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text")).filter("text IS NOT NULL").join(chosen, "row")
    # Copies of one text mostly share the pair of words of least hash; they teach once.
    pairs = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+\s+\S+"), F.lit(0))
    sketch = F.coalesce(F.array_min(F.transform(pairs, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    sample = sample.withColumn("sketch", sketch).groupBy("sketch", "toxic").agg(F.min_by("text", "row").alias("text")).select("text", "toxic")

    counted = sample.mapInArrow(_count_stems, "stem string, toxic int, texts long").groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("good"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad_n, good_n = size.get(1, 0), size.get(0, 0)
    if not bad_n or not good_n:
        return Grammar({}, (*(float(f) for f in FACTORS), 0.0, -3.0))
    b, g = F.col("bad") / bad_n, F.col("good") / good_n
    odds = F.log((F.col("bad") + 0.5) / (bad_n + 1)) - F.log((F.col("good") + 0.5) / (good_n + 1))
    prior = bad_n / (bad_n + good_n)
    share_bad = F.col("bad") / (F.col("bad") + F.col("good"))
    # Log-likelihood ratio against the prior; it must outweigh the number of terms tried.
    gain = F.col("bad") * F.log(share_bad / prior) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share_bad) / (1 - prior))).otherwise(0.0)
    tried = counted.filter("bad + good >= 3").count()
    found = counted.filter((b > g) & (F.col("bad") >= 3) & (gain > float(np.log(max(2, tried)))) & (odds > MIN_ODDS)).select("stem", odds.alias("weight"))
    terms = _distinct_terms({r["stem"]: float(r["weight"]) for r in found.collect()})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(terms)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_features(t, machine) for t in batch.column(0).to_pylist()], pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    rows = sample.mapInArrow(measured, "x array<double>, toxic int").toPandas()
    x, y = np.stack(rows["x"].to_numpy()), rows["toxic"].to_numpy(float)
    weights = _fit(x, y)
    # The constant of the sample, moved to the share of toxic rows among all labels.
    weights[-1] += np.log(totals[1] / totals[0]) - np.log(bad_n / good_n)
    return Grammar(terms, tuple(float(w) for w in weights))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the least."""
    terms, weights = grammar.terms, np.array(grammar.weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = _automaton(terms)
        for batch in batches:
            x = np.array([_features(t or "", machine) for t in batch.to_pylist()]).reshape(-1, FEATURES)
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return score(text)
