"""Orders, weights and limits of mixtures, and article parts with misleading names. All rows are made up for the tests."""

import numpy as np
import pytest

from dimfold.llm.html_text import main_texts
from dimfold.llm.mixing import BLOCKS, mix_sources


def mixture(spark, sizes, **options):
    rows = [(i, source, "word " * 10) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), **options).toPandas()


def test_every_pass_has_its_own_order_of_blocks(spark):
    mixed = mixture(spark, {"small": 300, "large": 1200})
    small = mixed[mixed.source == "small"]
    assert small["copy"].max() >= 2
    blocks = [list(small[small["copy"] == c].sort_values("position").block.drop_duplicates()) for c in (0, 1)]
    assert sorted(blocks[0]) == sorted(blocks[1]) and len(blocks[0]) < BLOCKS
    start = blocks[1].index(blocks[0][0])
    assert blocks[0] != blocks[1][start:] + blocks[1][:start]


@pytest.mark.parametrize("target", [0.3, 0.6, 0.9])
def test_weights_meet_the_target_entropy(spark, target):
    mixed = mixture(spark, {"a": 100, "b": 900, "c": 3000}, target_entropy=target, max_repeats=50)
    shares = mixed.groupby("source").n_tokens.sum() / mixed.n_tokens.sum()
    own = np.array([100, 900, 3000]) / 4000
    # Weights are only ever evened out, so the sources' own entropy is the least there is.
    expected = max(target * np.log(3), -(own * np.log(own)).sum())
    assert -(shares * np.log(shares)).sum() == pytest.approx(expected, abs=0.01)


def test_budget_and_a_single_source(spark):
    half = mixture(spark, {"a": 1000}, budget_share=0.5)
    assert half.n_tokens.sum() == 5000 and half.doc_id.is_unique
    assert len(mixture(spark, {"a": 1000}, target_entropy=0.5)) == 1000


def test_parts_of_an_article_are_kept_whatever_they_are_called(spark):
    kept = ['<div class="market-share"><p>Half of all sales</p></div>', '<table class="header"><tr><td>Year and sum</td></tr></table>',
            '<figure class="banner"><p>The old bridge</p></figure>', '<section id="cold-cookies"><p>Bake at low heat</p></section>']
    dropped = ['<div class="share-bar"><p>Tell your friends</p></div>', '<div class="box post-footer"><p>Filed under news</p></div>', '<div class="comments"><p>First!</p></div>',
               '<div class="user-comments"><p>Second!</p></div>', '<aside><p>Read more</p></aside>', '<div class="ad"><p>Buy now</p></div>']
    body = "<p>The town built a bridge and then another one beside it.</p>" + "".join(a + b for a, b in zip(kept + ["", ""], dropped))
    rows = [(i, "http://a.example/x", f"<html><body><div class='market-menu'>Home</div><article>{body}</article></body></html>", "t") for i in (1, 1, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = [r.text for r in main_texts(pages).collect()]
    assert texts == ["\n\n".join(["The town built a bridge and then another one beside it.", "Half of all sales", "Year and sum", "The old bridge", "Bake at low heat"])] * 3
    assert main_texts(pages.limit(0)).count() == 0
