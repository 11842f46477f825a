"""The corpus pipeline: from raw documents to an ordered training mixture.

Each stage is a function of (spark, docs, root), where ``root`` holds the other input
tables, and works on all rows that the stage before it kept. ``run`` writes each stage's
result as Parquet and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm.decontamination import contamination
from dimfold.llm.mixing import mix_sources
from dimfold.llm.near_duplicates import near_duplicates
from dimfold.llm.queries import TOXIC_FROM
from dimfold.llm.stored import stored
from dimfold.llm.toxicity import learn_grammar, toxicity


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat a doc_id the smallest, compared column by column; all other rows as they are."""
    repeated = stored(docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return docs
    smallest = docs.join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(smallest.select("row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the clause grammar, taught by the table of labels, finds clean.

    Null and empty texts are clean. All columns stay as they are.
    """
    grammar = learn_grammar(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return docs.filter(toxicity(F.col("text"), grammar) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one of smallest id, of each group of near copies. Rows that repeat an id are one document.

    Texts without words are copies of nothing. Rows without an id belong to no group and stay.
    """
    docs = one_row_per_id(docs)
    copies = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item; also those without words or an id."""
    found = contamination(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in use, each with its number of tokens, the number of the copy and its place in the mixture.

    Rows that repeat an id are one document. Those without words or an id have no place in
    the mixture. Where a document already has a column ``n_tokens``, ``copy`` or
    ``position``, the new one is called ``mixture_n_tokens`` and so on.
    """
    docs = one_row_per_id(docs)
    taken = {c.lower() for c in docs.columns}
    places = mix_sources(docs).select("doc_id", *[F.col(c).alias(f"mixture_{c}" if c in taken else c) for c in ("n_tokens", "copy", "position")])
    return docs.join(places, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
