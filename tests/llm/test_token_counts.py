"""Token counts by pre-token against the tokenizer on whole texts.

All texts are made up for the tests."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from dimfold.llm import token_counts
from dimfold.llm.token_counts import TokenCounter, load_tokenizer, token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", "  ", "a", "the", "▁", "é", "\n", "\t", "\0", "<s>", "</s>", "<0x0A>", "ing", "　", "😀", ",", "."]


@pytest.fixture(scope="module")
def whole():
    encode = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode
    return lambda text: len(encode(text or ""))


def test_counts_equal_the_tokenizer(spark, whole):
    r = random.Random(4)
    texts = [None, "", " ", "  ", "a ", " a", "x" * 300_000, "word " * 100_000, "word " * 100_000] + ["".join(r.choices(PARTS, k=r.randint(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, part string").repartition(5)
    tokenizer = load_tokenizer(docs, MODEL)
    assert "word" in tokenizer.value[1]
    got = {r.doc_id: r.tokens for r in docs.select("doc_id", token_count(F.col("text"), tokenizer).alias("tokens")).collect()}
    assert got == {i: whole(t) for i, t in enumerate(texts)}


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(token_count(F.col("text"), load_tokenizer(docs, MODEL))).count() == 0


def test_a_worker_that_forgets_counts_the_same(monkeypatch, whole):
    monkeypatch.setattr(token_counts, "HELD_CHARACTERS", 50)
    with open(MODEL, "rb") as file:
        counter = TokenCounter(file.read(), {"the": 1})
    r = random.Random(5)
    for _ in range(500):
        text = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(9)) + " the "
        assert counter(text) == whole(text)
    assert counter.held <= 50
