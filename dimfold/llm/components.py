"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Returns (node, component); nodes without an edge to another node are absent, rows
    with a null end are ignored. Alternates two rewrites that keep connectivity: each
    node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of steps grows with the logarithm of the longest path. Minima are
    combined before each shuffle, so a node with very many edges is no hot spot.
    """
    tree = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "components")
    before = None
    while True:
        after = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
        both = tree.union(tree.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        parent = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(parent, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        tree = stored(smaller.union(parent).distinct(), "components")
    return tree.union(tree.select("b", "b").distinct()).toDF("node", "component")
