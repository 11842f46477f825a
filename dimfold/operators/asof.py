"""The latest value known at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(rows: DataFrame, facts: DataFrame, key: str, ts: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the latest of ``facts`` with the same ``key``, not after ``ts``.

    Of facts at one time the smallest value counts. Every row is returned once, with NULL where
    no fact fits or its key or time is NULL. ``rows`` must not have a column called ``name``.

    Rows meet the facts of their own hour, and otherwise the last fact of an earlier hour. So a
    very active key is spread over as many tasks as there are hours, and one key's window
    across the hours holds a single row for each.
    """
    own = [key, "__hour"]
    hour = F.date_trunc("hour", ts)
    known = facts.filter(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(value).isNotNull()).groupBy(key, ts).agg(F.min(value).alias("__fact"))
    both = rows.withColumn("__asks", F.lit(True)).unionByName(known, allowMissingColumns=True).withColumn("__hour", hour)
    so_far = Window.partitionBy(*own).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("__within", F.last("__fact", ignorenulls=True).over(so_far)).filter("__asks")

    asked = rows.select(key, hour.alias("__hour")).filter(F.col(key).isNotNull() & F.col("__hour").isNotNull()).distinct()
    hourly = known.groupBy(key, hour.alias("__hour")).agg(F.max_by("__fact", ts).alias("__latest")).unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hourly.groupBy(*own).agg(F.max("__latest").alias("__latest"))
              .select(*own, F.last("__latest", ignorenulls=True).over(earlier).alias("__before")))
    return within.join(before, own, "left").select(*rows.columns, F.coalesce("__within", "__before").alias(name))
