"""Deduplication of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` per ``keys`` (NULL keys group together).

    ``row_number() = 1`` over the key window is planned with a group limit before the
    shuffle, so each task forwards at most one row per key. ``order_by`` must be unique
    for the choice to be deterministic. ``dropDuplicates(keys)`` would keep any row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def duplicates_of_first(df: DataFrame, keys: list[str], order_by: str, kept: str = "kept_id") -> DataFrame:
    """Rows that ``keep_first`` removes, each with the ``order_by`` value kept in its place.

    The kept value is the group minimum, a plain aggregate; joining it back on the keys
    (null-safe) finds every other row. Both sides shuffle on the keys once.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_by).alias(kept)).alias("f")
    rows = df.alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return (rows.join(firsts, cond, "inner").filter(F.col(f"r.{order_by}") > F.col(f"f.{kept}"))
            .select(F.col(f"r.{order_by}"), F.col(f"f.{kept}"), *[F.col(f"r.{k}") for k in keys]))
