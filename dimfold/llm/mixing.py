"""Mix sources to target weights under a token budget.

Source shares are raised to a power between 0 and 1, which moves weight from large sources
to small ones. The power is found by bisection. The weights are then realised as passes
over blocks of each source in a pseudo-random order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

# Blocks that each source is dealt into; the last pass ends inside one of them.
BLOCKS = 1024


def tempered(tokens: np.ndarray, power: float) -> np.ndarray:
    """Normalised source weights at one power of the token shares."""
    raised = (tokens / tokens.sum()) ** power
    return raised / raised.sum()


def _bisect(allowed: Callable[[float], bool], steps: int = 50) -> float:
    """Smallest power in [0, 1] that is allowed; 1 must be, and larger ones stay allowed."""
    low, high = 0.0, 1.0
    if allowed(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def mixture_quotas(tokens: np.ndarray, budget_share: float | None, max_repeats: float, target_entropy: float | None = None) -> np.ndarray:
    """Tokens to take from each source, at its tempered weight and within a repetition limit.

    Without ``budget_share`` the budget is the least that uses every source once in full.
    Without ``target_entropy`` the evenest weights are taken that repeat no source more
    than ``max_repeats`` times. With it (as a share of the greatest possible entropy), the
    weights move no further from the sources' own shares than that entropy asks.
    """

    def quotas(power: float) -> np.ndarray:
        weights = tempered(tokens, power)
        return weights * ((tokens / weights).max() if budget_share is None else min(budget_share, max_repeats) * tokens.sum())

    power = _bisect(lambda a: bool((quotas(a) <= max_repeats * tokens * (1 + 1e-9)).all()))
    if target_entropy is not None and len(tokens) > 1:

        def below(a: float) -> bool:
            w = tempered(tokens, a)
            return -(w * np.log(w)).sum() <= target_entropy * np.log(len(tokens))

        power = max(power, _bisect(below) if below(1.0) else 1.0)
    return quotas(power)


def token_count(text: Column) -> Column:
    """Words of a text, as a stand-in for tokens where no tokenizer is given; null is 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                budget_share: float | None = None, max_repeats: float = 4.0, target_entropy: float | None = None, seed: int = 7) -> DataFrame:
    """Choose and order documents so that sources meet their tempered weights.

    The budget is ``budget_share`` of all tokens (at most ``max_repeats``), or by default
    what it takes to use every document at least once. Returns one row per document and use, (id_col, source_col, n_tokens, copy,
    block, position): ``copy`` counts a document's uses from 0, ``position`` from 0 to 1
    orders the mixture, in which every stretch holds the sources at their weights. A source
    is used in whole passes, then in whole blocks, then up to the document with which its
    share is reached; so it exceeds its share by less than one document. A null source is a
    source of its own; documents without words or with a null id are left out; rows that
    repeat an id are documents of their own. Other columns are ignored.
    """
    own = F.xxhash64(id_col, F.lit(seed))
    block = F.pmod(own, F.lit(BLOCKS)).cast("int")
    counted = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), token_count(F.col(text_col)).alias("n_tokens"), block.alias("block"))
                     .filter("id IS NOT NULL AND n_tokens > 0"), "token_counts")
    blocks = stored(counted.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "block_tokens")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).toPandas()
    sources["quota"] = mixture_quotas(sources["tokens"].to_numpy(float), budget_share, max_repeats, target_entropy) if len(sources) else 0.0
    spark = docs.sparkSession
    kind = docs.schema[source_col].dataType.simpleString()
    quotas = spark.createDataFrame([(None if r.source is None or r.source != r.source else r.source, int(r.tokens), float(r.quota)) for r in sources.itertuples()],
                                   f"source {kind}, total long, quota double")

    # Tokens of the last, partial pass before each block, and inside the block where it ends.
    order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.floor(F.col("quota") / F.col("total"))
    dealt = (blocks.join(quotas, blocks["source"].eqNullSafe(quotas["source"])).drop(quotas["source"])
             .withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
             .select("source", "block", "total", "quota", passes.cast("int").alias("passes"), (F.col("quota") - passes * F.col("total") - F.col("before")).alias("room"), "tokens"))
    joined = counted.join(dealt, counted["source"].eqNullSafe(dealt["source"]) & (counted["block"] == dealt["block"])).select(
        "id", counted["source"], "n_tokens", counted["block"], "total", "quota", "passes", "room", "tokens")
    whole = joined.filter("room >= tokens OR room <= 0").withColumn("uses", F.col("passes") + (F.col("room") > 0).cast("int"))
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("id"), "id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    ending = (joined.filter("room > 0 AND room < tokens").withColumn("used", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
              .withColumn("uses", F.col("passes") + (F.col("used") < F.col("room")).cast("int")).drop("used"))
    uses = whole.unionByName(ending).filter("uses > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("copy"))
    # Each pass has its own order of blocks, and the passes follow each other over the mixture.
    # An odd factor deals the blocks to places one to one, as their number is a power of two.
    turn = F.xxhash64("source", "copy", F.lit(seed))
    factor, shift = F.pmod(turn, F.lit(BLOCKS // 2)) * 2 + 1, F.pmod(F.shiftright(turn, 16), F.lit(BLOCKS))
    place = F.pmod(F.col("block") * factor + shift, F.lit(BLOCKS)) / BLOCKS
    inside = F.pmod(F.xxhash64("id", "copy"), F.lit(1 << 20)) / (BLOCKS * float(1 << 20))
    length = F.least(F.lit(1.0), F.col("quota") / F.col("total") - F.col("copy"))
    position = (F.col("copy") + (place + inside) * length) * F.col("total") / F.col("quota")
    return uses.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "n_tokens", "copy", "block", position.alias("position"))
