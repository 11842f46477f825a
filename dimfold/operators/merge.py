"""Keyed writes on immutable tables, computed as the next version of the table.

Parquet cannot update rows in place, so ``INSERT ... ON CONFLICT`` and ``DELETE ...
WHERE IN`` become joins that produce the complete next state; the caller publishes it
as a new version. Each operator shuffles both sides on the key once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.operators.checks import ConstraintError


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows as they are, plus batch rows whose key is not stored (``DO NOTHING``)."""
    return stored.unionByName(batch.join(stored.select(*keys), keys, "left_anti"))


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str], check_batch_keys: bool = False) -> DataFrame:
    """Batch rows replace stored rows with the same key; other stored rows stay.

    ``check_batch_keys`` first verifies the batch holds each key once, since a key
    given twice has no single replacement.
    """
    if check_batch_keys:
        dup = batch.groupBy(*keys).count().filter(F.col("count") > 1)
        if not dup.isEmpty():
            raise ConstraintError(f"batch holds a key {keys} more than once")
    return stored.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def upsert_with(stored: DataFrame, batch: DataFrame, keys: list[str], update: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Batch rows update stored rows with the same key; all other rows of both stay.

    ``update`` has a function for every column but the keys, which makes the new value from
    the stored and the given one (``ON CONFLICT DO UPDATE SET``). One join does it all, so
    the stored rows need not be looked up before they are replaced.
    """
    joined = stored.alias("s").join(batch.alias("b"), keys, "full")
    met = F.col(f"s.{keys[0]}").isNotNull() & F.col(f"b.{keys[0]}").isNotNull()
    return joined.select(*keys, *[F.when(met, new(F.col(f"s.{c}"), F.col(f"b.{c}"))).otherwise(F.coalesce(f"s.{c}", f"b.{c}")).alias(c)
                                  for c, new in update.items()])


def delete_where_in(df: DataFrame, doomed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not among ``doomed``'s keys."""
    return df.join(doomed.select(*keys), keys, "left_anti")
