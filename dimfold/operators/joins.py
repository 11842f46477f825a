"""Dimension lookups.

Fixed dimensions are broadcast after a check of their size in bytes. Dimensions that grow
with the facts are joined without a hint: Spark broadcasts them while its own statistics
allow that, and otherwise shuffles and splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table that may be copied to every executor by a hint.
BROADCAST_MAX_BYTES = 64 << 20


def fixed(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint; an error when its estimated size exceeds ``max_bytes``."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size > max_bytes:
        raise ValueError(f"a table of about {size} bytes is too large to broadcast")
    return F.broadcast(df)


def lookup(facts: DataFrame, dim: DataFrame, key: str, columns: list[Column], how: str = "left",
           dim_key: str | None = None) -> DataFrame:
    """Attach ``columns`` of ``dim`` to each fact row by ``facts[key] == dim[dim_key]``.

    ``dim`` must hold each key at most once, so no fact row is multiplied. With
    ``how='left'`` every fact row is kept and unmatched rows get NULLs; with
    ``how='inner'`` unmatched rows are dropped.
    """
    d = dim.select(F.col(dim_key or key).alias("__lk"), *columns)
    return facts.join(d, facts[key] == d["__lk"], how).drop("__lk")
