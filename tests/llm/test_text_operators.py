"""Text-preparation operators against brute force and round trips.

All texts, pages, labels and conversations are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimfold.llm import queries
from dimfold.llm.archive_audit import damaged_records
from dimfold.llm.chat import conversation_digests, escaped, format_reply_trees, read_turns, unescaped
from dimfold.llm.components import connected_components
from dimfold.llm.decontamination import contamination
from dimfold.llm.html_text import main_texts
from dimfold.llm.licenses import license_spans
from dimfold.llm.mixing import mix_sources
from dimfold.llm.near_duplicates import near_duplicates
from dimfold.llm.top_k import top_k
from dimfold.llm.toxicity import learn_grammar, toxicity
from dimfold.llm.url_filter import Rule, judge_pages

DOCS = "doc_id long, text string, source string, gram string, n long, component string"


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(r.choices(words, k=r.randint(1, 90))) for _ in range(40)]
    out = [None, "", " \n", "One", "one", "a b c d", "A  b\tc d"] + base
    for text in base[:25]:
        for _ in range(4):
            copy = text.split()
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice(words)
            out.append(" ".join(copy))
    return out


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_contamination_equals_brute_force(spark, texts):
    items = [texts[10], texts[12] and " ".join(texts[12].split()[:20]), "w1 w2", None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination(documents(spark, texts), bench).collect()}
    for i, t in enumerate(texts):
        w, hit, ids = re.findall(r"\w+", (t or "").lower()), set(), set()
        for k, item in enumerate(items):
            v = re.findall(r"\w+", (item or "").lower())
            n = min(10, len(v))
            windows = {tuple(v[j:j + n]) for j in range(len(v) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    ids.add(str(k))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(w), len(hit), sorted(ids))


def test_toxicity_on_texts_it_was_not_taught(spark):
    r = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in ("amo", "elu", "iro") for c in ("sta", "ren", "lip")]
    rows = []
    for i in range(900):
        text = r.choices(words, k=25)
        if i % 4 == 0:
            text[r.randrange(25)] = r.choice(["zorkish", "zorkling", "grumphead"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    grammar = learn_grammar(docs.select("doc_id", "text"), docs.filter("doc_id < 600").select("doc_id", "toxic"))
    held_out = docs.filter("doc_id >= 600").select("toxic", toxicity(F.col("text"), grammar).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in held_out)


def test_corpus_keeps_what_the_toxicity_job_finds_clean(spark, monkeypatch, tmp_path):
    for module in (corpus_pipeline, queries):
        monkeypatch.setattr(module, "learn_grammar", lambda docs, labels: None)
        monkeypatch.setattr(module, "toxicity", lambda text, grammar: text.cast("double"))
    docs = spark.createDataFrame([(i, str(i / 20)) for i in range(20)], "doc_id long, text string")
    for name in ("documents", "labels"):
        docs.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {r.doc_id for r in queries.document_toxicity(spark, str(tmp_path)).filter("predicted = 0").collect()}


def test_corpus_stages_take_repeated_ids_as_one_document(spark):
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, text), (2, text + " end"), (3, other), (3, other + " end"), (4, "alone")]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in kept) == [(1, text), (3, other), (4, "alone")]
    mixed = corpus_pipeline.mix(spark, docs, "").select("doc_id", "copy").collect()
    assert sorted(tuple(r) for r in mixed) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_mixture_uses_every_document_within_the_repeat_limit(spark, texts):
    mixed = mix_sources(documents(spark, texts), max_repeats=3).toPandas()
    assert set(mixed.doc_id) == {i for i, t in enumerate(texts) if (t or "").split()}
    assert mixed.groupby("doc_id").size().max() <= 4 and mixed.position.between(0, 1).all()
    assert mix_sources(documents(spark, texts).limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in r.integers(-2, 3, (90, 6)) / 64]
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")] * 6)]
    got = top_k(spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7).toPandas()
    x = np.floor(np.array(vectors) * 64).astype(int)
    for q in range(0, 90, 20):
        order = [i for i in np.lexsort((np.arange(90), -(x @ x[q]))) if i != q][:7]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == order
    assert set(got.query_id) == set(range(0, 90, 20))


def test_page_text_follows_the_host(spark):
    page = '<html><body><nav>Menu</nav><div class="c1"><p>A &amp; b<br>c</p><p>{}</p></div><div class="comments"><p>Me too, {}</p></div><div class="more"><p>{}</p></div></body>'
    usual = [(i, "http://h.example/", page.format("long text " * 20, "yes " * 90, "x")) for i in range(5)]
    odd = [(9, "http://h.example/", page.format("short", "", "other " * 50)), (10, "http://h.example/", None), (11, None, "plain")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(usual + odd, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & b c\n\n" + " ".join(["long text"] * 20) and got[9] == "A & b c\n\nshort"
    assert got[10] == "" and got[11] == "plain"


def test_layout_names_do_not_hide_the_page(spark):
    body = '<h1>Title</h1><p>{}</p>'.format("long text " * 20)
    side = '<div class="right-sidebar"><p>Aside</p></div><div class="sidebar"><p>Aside</p></div>'
    pages = [f'<html class="no-sidebar"><body class="{name}"><main id="header"><article class="post category-social">{body}</article></main>{side}</body></html>'
             for name in ("has-sidebar", "right-sidebar", "no-sidebar", "sticky-header", "menu")]
    pages += [f'<body><div class="{name}"><div class="text">{body}</div>{side}</div></body>' for name in ("page has-sidebar", "right-sidebar", "layout-with-sidebar", "sticky-header")]
    pages += [f'<body><article>{body}<article class="comment"><p>Me too</p></article></article></body>']
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Title\n\n" + " ".join(["long text"] * 20) for i in range(len(pages))}


def test_title_and_lead_beside_the_text_are_kept(spark):
    lead, text = " ".join(["lead words"] * 10), " ".join(["long text"] * 50)
    more = '<div class="more"><p><a href="/next">Another article that readers of this one liked</a></p><p>Top</p></div>'
    parts = f'<h1>Title</h1><div class="lead"><p>{lead}</p></div><div class="text"><p>{text}</p></div>'
    pages = [f'<body><div class="post">{parts}</div>{more}</body>', f'<body><div class="post"><div class="head"><h1>Title</h1></div><div><p>{lead}</p><div><p>{text}</p></div></div></div>{more}</body>',
             f"<body>{parts}</body>", parts]
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title\n\n{lead}\n\n{text}" for i in range(len(pages))}


def test_escaping_is_reversible(spark):
    r = random.Random(1)
    parts = ["<", "[", "\\", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|end|>", "|>", "$1", "é", "\n"]
    said = ["".join(r.choices(parts, k=8)) for _ in range(300)]
    rows = spark.createDataFrame([(s,) for s in said], "t string").select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("back")).collect()
    assert all(r.t == r.back for r in rows)
    assert not any(re.search(r"</?s>|\[/?INST\]|<</?SYS>>|<\|\w+\|>", r.e) for r in rows)


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "</s>good", 1.0), (1, 4, 3, "user", None, 1.0),
            (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0)]
    done = format_reply_trees(spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double"))
    got = done.select("leaf", read_turns(F.col("formatted")).alias("turns"), "formatted", "learn").collect()
    assert [(r.leaf, [tuple(t) for t in r.turns]) for r in got] == [(4, [("user", "q"), ("assistant", "</s>good"), ("user", "")])]
    (start, length), = got[0].learn
    assert got[0].formatted[start:start + length] == "<\\/s>good"
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_aliases_share_verdicts(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "https://a.example/x", link.format("http://bad.example/y")), (2, "http://b.example/", '<META http-equiv="refresh" content="0; url=https://a.example/x">'),
            (3, "http://c.example/", link.format("http://good.example/")), (4, "http://c.example/z", link.format("http://bad.example/z")),
            (5, "http://c.example/z", link.format("//good.example/")), (6, None, None), (7, "none", ""), (8, "http://sub.BAD.example?q", None)]
    # Links relative to the page and with character references, each to a page that is an alias of a blocked one.
    relative = [("http://d.example/a/page", link.format("item.html"), "http://d.example/a/item.html"), ("http://e.example/list?page=1", link.format("?page=2&amp;x=&#38;"), "http://e.example/list?page=2&x=&"),
                ("http://f.example/a/b/c", '<meta http-equiv="refresh" content="0; url=../d?to=http://x.example/&amp;y">', "http://f.example/a/d?to=http://x.example/&y"),
                ("http://g.example", link.format("./&#x61;/../b/.."), "http://g.example/"), ("http://h.example/a", link.format("/b?c&amp;amp;"), "http://h.example/b?c&amp;")]
    for i, (page, html, target) in enumerate(relative):
        rows += [(10 + 2 * i, page, html), (11 + 2 * i, target, link.format(f"http://bad.example/{i}"))]
    rules = [Rule("bad.example", allow=False), Rule("good.example/", allow=True)]
    got = {r.page_id: (r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("bad.example", "block")} | {i: (None, "block") for i in range(10, 20)}


def test_license_notices_with_small_changes(spark):
    said = ["x " * 30 + "Licensed under the Apache License, Version 2.0. " + "y " * 5, "this work is now licensed under the GNU General Public License version 3", "license", None]
    got = sorted(tuple(r) for r in license_spans(documents(spark, said)).select("doc_id", "license", "first_word", "last_word").collect())
    assert got == [(0, "Apache-2.0", 30, 37), (1, "GPL-3.0", 0, 12)]


def test_license_notices_of_few_words(spark):
    said = ["All rights reserved.", "Some rights reserved", "x (c) ALL RIGHTS RESERVED. All rights reserved. " + "y " * 9, "all rights"]
    name = "LicenseRef-All-Rights-Reserved"
    got = sorted(tuple(r) for r in license_spans(documents(spark, said)).collect())
    assert got == [(0, name, 1.0, 0, 2), (2, name, 1.0, 2, 4), (2, name, 1.0, 5, 7)]
    own = license_spans(documents(spark, said), [("A", "some rights"), ("B", "")]).select("doc_id", "license", "first_word").collect()
    assert [tuple(r) for r in own] == [(1, "A", 0)]


def test_audit_finds_exactly_the_damage(spark):
    kept = {(f, o): f"record {f} {o}" for f in range(3) for o in range(0, 40 << 20, 700_001)}
    copy = dict(kept) | {(0, 0): "changed", (2, 5): "added"}
    del copy[1, 700_001]
    frame = lambda rows: spark.createDataFrame([(*k, v) for k, v in rows.items()], "file long, offset long, record string")
    got = {tuple(r) for r in damaged_records(frame(kept), frame(copy)).collect()}
    assert got == {(0, 0, "changed"), (2, 5, "added"), (1, 700_001, "missing")}
    assert damaged_records(frame(kept), frame(kept)).count() == 0


def test_audit_finds_a_file_that_only_the_shorter_copy_has(spark):
    frame = lambda rows: spark.createDataFrame(rows, "file long, offset long, record string")
    long, short = frame([(0, 0, "a"), (0, 40 << 20, "b")]), frame([(0, 0, "a"), (9, 0, "c"), (9, 5, "d")])
    assert {tuple(r) for r in damaged_records(long, short).collect()} == {(0, 40 << 20, "missing"), (9, 0, "added"), (9, 5, "added")}
    assert {tuple(r) for r in damaged_records(short, long).collect()} == {(0, 40 << 20, "added"), (9, 0, "missing"), (9, 5, "missing")}


def test_corpus_stages_take_any_columns_and_rows(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text), (None, text), (3, None), (4, ""), (5, "alone"), (6, "a" * 200_000 + " b" * 100_000)]
    docs = spark.createDataFrame([(*row, "web", 7, "x", 0.5, "t") for row in rows], "doc_id long, text string, source string, n_tokens int, Copy string, position double, toxicity string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=str)
    for stage, kept in ((corpus_pipeline.drop_toxic, [1, 2, 3, 4, 5, 6, None]), (corpus_pipeline.drop_near_duplicates, [1, 3, 4, 5, 6, None]), (corpus_pipeline.drop_contaminated, [1, 2, 3, 4, 5, 6, None])):
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == docs.columns and ids(done) == kept
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "mixture_n_tokens", "mixture_copy", "mixture_position"]
    assert set(ids(mixed)) == {1, 2, 5, 6} and {r.n_tokens for r in mixed.collect()} == {7}
