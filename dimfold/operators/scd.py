"""Type-2 slowly changing dimension history.

A history row is a run: a maximal stretch of consecutive periods of one entity with
equal tracked values (NULL equal to NULL). ``start_date`` and ``end_date`` are the
run's first and last periods, both inclusive; the open run ends at the as-of period.

Shuffle plan: the backfill shuffles the slim snapshots once on the entity; the window
and the run aggregation reuse that partitioning. The incremental step joins only the
open runs with the new snapshot; closed runs pass through without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScdSpec:
    key: str = "actorid"
    period: str = "current_year"
    tracked: list[str] = field(default_factory=lambda: ["quality_class", "is_active"])


def _same(a: list[Column], b: list[Column]) -> Column:
    cond = None
    for x, y in zip(a, b):
        c = x.eqNullSafe(y)
        cond = c if cond is None else cond & c
    return cond


def change_streaks(snapshots: DataFrame, spec: ScdSpec = ScdSpec()) -> DataFrame:
    """Flags each snapshot whose tracked values differ from the entity's previous one
    (``change_indicator``, 0 on the first) and numbers the runs (``streak_id`` from 0)."""
    s = spec
    w = Window.partitionBy(s.key).orderBy(s.period)
    prev = [F.lag(c).over(w) for c in s.tracked]
    first = F.lag(F.col(s.period)).over(w).isNull()
    changed = F.when(first | _same([F.col(c) for c in s.tracked], prev), 0).otherwise(1)
    out = snapshots.select(s.key, s.period, *s.tracked).withColumn("change_indicator", changed.cast("int"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("streak_id", F.sum("change_indicator").over(run).cast("bigint"))


def scd2_backfill(snapshots: DataFrame, as_of: int, spec: ScdSpec = ScdSpec()) -> DataFrame:
    """Whole history as of ``as_of`` from the snapshots up to it, in one query.

    A value that returns after a change starts a new run (A, B, A gives three runs).
    """
    s = spec
    streaks = change_streaks(snapshots.filter(F.col(s.period) <= as_of), s)
    runs = streaks.groupBy(s.key, "streak_id", *s.tracked).agg(
        F.min(s.period).alias("start_date"), F.max(s.period).alias("end_date"))
    return runs.select(s.key, *s.tracked, F.lit(as_of).cast("int").alias(s.period),
                       F.col("start_date").cast("int"), F.col("end_date").cast("int"))


def scd2_classify(history: DataFrame, snapshot: DataFrame, period: int, spec: ScdSpec = ScdSpec()) -> DataFrame:
    """Records of the update of ``history`` (as of ``period - 1``) with snapshot ``period``.

    * ``historical``: runs closed before ``period - 1``, as they are; also an open run
      whose entity is missing from the snapshot, which stays closed at ``period - 1``.
    * ``unchanged``: an open run whose tracked values equal the snapshot's, extended.
    * ``changed``: the open run as it was, plus a run ``[period, period]``.
    * ``new``: an entity without history gets ``[period, period]``.
    """
    s = spec
    prev = period - 1
    closed = history.filter(F.col("end_date") < prev).select(
        s.key, F.lit("historical").alias("record_type"), *s.tracked, "start_date", "end_date")
    ly = history.filter(F.col("end_date") == prev).alias("ly")
    ty = snapshot.filter(F.col(s.period) == period).alias("ty")
    j = ly.join(ty, F.col(f"ly.{s.key}") == F.col(f"ty.{s.key}"), "full")
    has_old, has_new = F.col(f"ly.{s.key}").isNotNull(), F.col(f"ty.{s.key}").isNotNull()
    same = _same([F.col(f"ly.{c}") for c in s.tracked], [F.col(f"ty.{c}") for c in s.tracked])

    def rec(kind: str, src: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("record_type"), *[F.col(f"{src}.{c}").alias(c) for c in s.tracked],
                        start.cast("int").alias("start_date"), end.cast("int").alias("end_date"))

    old_run = F.col("ly.start_date"), F.col("ly.end_date")
    opened = F.lit(period), F.lit(period)
    records = (F.when(has_old & has_new & same, F.array(rec("unchanged", "ly", F.col("ly.start_date"), F.lit(period))))
               .when(has_old & has_new, F.array(rec("changed", "ly", *old_run), rec("changed", "ty", *opened)))
               .when(has_new, F.array(rec("new", "ty", *opened)))
               .otherwise(F.array(rec("historical", "ly", *old_run))))
    current = j.select(F.coalesce(F.col(f"ly.{s.key}"), F.col(f"ty.{s.key}")).alias(s.key),
                       F.inline(records))
    return closed.unionByName(current)


def scd2_incremental(history: DataFrame, snapshot: DataFrame, period: int, spec: ScdSpec = ScdSpec()) -> DataFrame:
    """History as of ``period`` from history as of ``period - 1`` and snapshot ``period``."""
    s = spec
    return scd2_classify(history, snapshot, period, s).select(
        s.key, *s.tracked, F.lit(period).cast("int").alias(s.period), "start_date", "end_date")


def state_as_of(history: DataFrame, period: int, spec: ScdSpec = ScdSpec()) -> DataFrame:
    """Each entity's tracked values in ``period``: the run containing it, bounds inclusive."""
    s = spec
    return history.filter((F.col("start_date") <= period) & (F.col("end_date") >= period)).select(
        s.key, *s.tracked, "start_date")


def join_as_of(facts: DataFrame, history: DataFrame, period: Column, attributes: dict[str, str], spec: ScdSpec = ScdSpec()) -> DataFrame:
    """Each fact with the tracked values its entity had in ``period``, NULL where it had no run then.

    ``attributes`` maps tracked columns to their new names. Runs of an entity do not overlap,
    so no fact is multiplied. The join is on the entity with the bounds as a condition, which
    lets Spark split a very frequent entity's facts over tasks; each task then holds that
    entity's runs, of which there is at most one per period.
    """
    s = spec
    runs = history.select(F.col(s.key).alias("__entity"), F.col("start_date").alias("__from"), F.col("end_date").alias("__to"),
                          *[F.col(c).alias(name) for c, name in attributes.items()])
    dated = facts.withColumn("__period", period)
    return dated.join(runs, (F.col(s.key) == F.col("__entity")) & F.col("__period").between(F.col("__from"), F.col("__to")), "left") \
        .drop("__entity", "__from", "__to", "__period")
