"""Near words and their favoured spellings against a comparison of all words.

All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dimfold.llm import spelling_variants as module
from dimfold.llm.spelling_variants import spelling_variants


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found, forms, sharing = {}, {}, defaultdict(set)
    # Near words have a word in common that either is or becomes by losing a letter.
    shortened = {w: {w} | {w[:i] + w[i + 1:] for i in range(len(w))} for w in counts}
    for word in counts:
        for short in shortened[word]:
            sharing[short].add(word)
    for word, n in counts.items():
        close = sorted((-counts[w], w) for w in set().union(*map(sharing.get, shortened[word])) if near(w, word))
        form = close[0][1] if close and -close[0][0] >= 2 * n else None
        forms[word] = form
        found[word] = (form, n, len(close), form and counts[form])
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


@pytest.mark.parametrize("tile_words", [2_048, 7])
def test_equal_to_all_pairs(spark, monkeypatch, tile_words):
    monkeypatch.setattr(module, "TILE_WORDS", tile_words)
    r = random.Random(tile_words)
    base = ["".join(r.choices("abß÷é", k=r.randint(4, 8))) for _ in range(40)]
    words = []
    for word in base:
        for _ in range(12):
            i = r.randrange(len(word))
            changed = r.choice([word, word[:i] + word[i + 1:], word[:i] + r.choice("abXÿ") + word[i:], word[:i] + "z" + word[i + 1:]])
            words += [changed] * r.choice([1, 2, 3, 3, 6, 12, 30])
    r.shuffle(words)
    long = "w" * 3_000
    texts = [None, "", "ab1cd", long, long + " " + long, long[1:] + " Łodz " + long[1:] + "-" + long[1:].upper()] + [r.choice([" ", ", ", "ł", "×1"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string, form string")
    got = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling_variants(docs).collect()}
    want = expected(texts)
    assert got == want and any(form for form, *_ in want.values()) and any(v[0] != v[1] for v in want.values() if v[0])


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("12 ab",)], "text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0
