"""Visits: stretches of a user's events without a long gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap: Column) -> DataFrame:
    """``rows`` with a number that rises where ``start`` is more than ``gap`` after the ``end`` before it."""
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    after_gap = (F.col(start) > F.lag(end).over(ordered) + gap).cast("int")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("__gap", after_gap).withColumn("__session", F.sum(F.coalesce("__gap", F.lit(0))).over(running)).drop("__gap")


def sessions(events: DataFrame, user: str, ts: str, host: str, url: str, gap: str = "30 minutes", landing: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: a user's events with at most ``gap`` between one and the next.

    Returns the user, session_start, session_end, hits, hosts (distinct, not NULL) and
    landing_url, the smallest ``url`` at the start. The columns named by ``landing`` are taken
    from that same event; among events of one time and url, from the smallest, NULLs last.
    Rows without user or time are dropped.

    Events are first joined up within each user and hour, so that a very active user is
    spread over as many tasks as there are hours. What one user's window holds afterwards is
    a few rows per hour, which are joined again where they meet within ``gap``.
    """
    length = F.expr(f"INTERVAL '{gap.split()[0]}' {gap.split()[1].rstrip('s')}")
    kept = events.filter(F.col(user).isNotNull() & F.col(ts).isNotNull()).withColumn("__hour", F.date_format(ts, "yyyy-MM-dd HH"))
    first = F.struct(F.col(ts).alias("at"), *[part for c in (url, *landing) for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    parts = _numbered(kept, [user, "__hour"], ts, ts, length).groupBy(user, "__hour", "__session").agg(
        F.min(ts).alias("start"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("hits"), F.collect_set(host).alias("hosts"),
        F.min(first).alias("landing")).drop("__session", "__hour")
    whole = _numbered(parts, [user], "start", "end", length).groupBy(user, "__session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("hits").alias("hits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("long").alias("hosts"), F.min("landing").alias("landing"))
    return whole.select(user, "session_start", "session_end", "hits", "hosts", F.col("landing")[url].alias("landing_url"), *[F.col("landing")[c].alias(c) for c in landing])
