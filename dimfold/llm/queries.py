"""Text-preparation jobs over the input tables.

Each is a function of (spark, root), where ``root`` holds ``<table>.parquet``, and returns
one row per input row with the operator's findings, digested where the finding is a text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm.decontamination import contamination
from dimfold.llm.html_text import main_texts
from dimfold.llm.licenses import license_spans
from dimfold.llm.mixing import mix_sources
from dimfold.llm.near_duplicates import near_duplicates
from dimfold.llm.token_counts import load_tokenizer, token_count
from dimfold.llm.top_k import top_k
from dimfold.llm.toxicity import learn_grammar, toxicity
from dimfold.llm.url_filter import Rule, judge_pages

TOXIC_FROM = 0.3
TOKEN_LIMIT = 4096
URL_RULES = [Rule("net/", allow=False), Rule("example.net/en/", allow=True), Rule("example.com/de/", allow=False), Rule("org/fr/", allow=True)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of 5-word sequences are at least 80 % similar."""
    return near_duplicates(_table(spark, root, "documents"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Measure benchmark passages of ten words and more in every document."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a grammar that a held-out quarter never taught."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    grammar = learn_grammar(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Order the documents as a mixture of evened-out sources, each used in full and at most four times."""
    return mix_sources(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the rules above and by its aliases."""
    return judge_pages(_table(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return main_texts(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 closest other vectors for each vector whose id is divisible by 20."""
    return top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document, with their place and coverage."""
    return license_spans(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens.

    ``model`` is a file in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = _table(spark, root, "documents")
    tokenizer = load_tokenizer(docs, os.path.join(os.environ["TOKENIZER_DIR"], model))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
