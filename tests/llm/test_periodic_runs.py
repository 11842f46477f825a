"""Periodic runs against a direct search over all periods.

All texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from dimfold.llm import periodic_runs as module
from dimfold.llm.periodic_runs import periodic_runs, run_digests

DOCS = "doc_id long, text string, start long, runs string, found string"


def runs_of(words, min_length=6, min_exponent=4):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_exponent * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(r):
    some = [r.choice("abcde"[:r.randint(1, 5)]) for _ in range(r.randint(0, 30))]
    loop = [r.choice("abc") for _ in range(r.randint(1, 5))] * r.randint(1, 9)
    return some + loop[:r.randint(1, len(loop))] + some[:3]


def documents(spark, texts):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_runs_equal_a_direct_search(spark, monkeypatch):
    r = random.Random(6)
    texts = [made_up(r) for _ in range(1500)]
    docs = documents(spark, [" ".join(t) for t in texts])
    got = docs.select("doc_id", periodic_runs(F.col("text")).alias("f"), periodic_runs(F.col("text"), 2, 2).alias("squares")).collect()
    for row in got:
        assert [tuple(x) for x in row.f.runs] == runs_of(texts[row.doc_id])
        assert [tuple(x) for x in row.squares.runs] == runs_of(texts[row.doc_id], 2, 2)
        dropped = {i for s, n, p in runs_of(texts[row.doc_id]) for i in range(s + p, s + n)}
        assert row.f.collapsed == " ".join(w for i, w in enumerate(texts[row.doc_id]) if i not in dropped)


def test_slices_do_not_matter():
    r = random.Random(7)
    texts = [" ".join(made_up(r)) for _ in range(60)]
    whole = module._read_slice([t.encode().split() for t in texts], 6, 4).to_pylist()
    assert whole == [module._read_slice([t.encode().split()], 6, 4).to_pylist()[0] for t in texts]


def test_odd_texts_and_digests(spark):
    long = "la " * 200_000 + "end"
    texts = [None, "", " \n\t", "one", "a a a a a a", "A a A a A a A a", "x\u00a0y\u2003z " * 6, "ab ab ab ab ab ab x ab ab ab ab ab ab", long, long]
    got = {r.doc_id: r for r in run_digests(documents(spark, texts)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [got[i][1:6] for i in range(10)] == [(0, None, None, None, None)] * 4 + [
        (1, 0, 6, 1, 6000), (1, 0, 8, 2, 4000), (1, 0, 6, 1, 6000), (2, 0, 6, 1, 6000), (1, 0, 200_000, 1, 200_000_000), (1, 0, 200_000, 1, 200_000_000)]
    assert got[0].runs_sha256 == got[0].collapsed_sha256 == digest("")
    assert (got[7].runs_sha256, got[7].collapsed_sha256) == (digest("0,6,1\n7,6,1\n"), digest("ab x ab"))
    assert got[8].collapsed_sha256 == digest("la end")
    assert run_digests(documents(spark, texts).limit(0)).count() == 0
