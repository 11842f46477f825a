"""Cumulative dimension snapshots: one row per entity and period holding all history so far.

The operators are generic over the entity key, the period column and the item fields;
``plans.actors`` applies them to actors, release years and films.

Shuffle plan: facts are deduplicated and rolled up per (entity, period) with partial
aggregation, so a hot entity is spread over its periods before any per-entity step.
The backfill then needs one more shuffle on the entity for its running window; the
periods without facts are generated in place by ``explode(sequence)`` rather than by
joining a spine, which would shuffle again. Snapshots are many times larger than their
facts, so the number of tasks that build them follows from the number of facts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.arrays import concat_safe
from dimfold.functions.classes import QUALITY_BANDS, quality_class

# Facts from which one task builds all snapshots.
TASK_FACTS = 25_000


@dataclass(frozen=True)
class CumulativeSpec:
    """Names of the columns a cumulative dimension is built from."""

    key: str = "actorid"
    label: str = "actor"          # display name: smallest spelling of the first period
    period: str = "year"          # period column of the facts
    out_period: str = "current_year"
    items: list[str] = field(default_factory=lambda: ["film", "votes", "rating", "filmid"])
    item_key: str = "filmid"      # items are ordered by this field within a period
    metric: str = "rating"        # averaged per period into the class
    items_col: str = "films"
    class_col: str = "quality_class"
    active_col: str = "is_active"
    bands: list = field(default_factory=lambda: list(QUALITY_BANDS))


def period_rollup(facts: DataFrame, spec: CumulativeSpec = CumulativeSpec(), with_items: bool = True) -> DataFrame:
    """Per entity and period: items ordered by ``item_key``, the exact mean and its class.

    Exact repeated fact rows count once. Columns: key, period, label, [items_col],
    metric_sum, metric_n, avg_<metric> (double) and the class column.
    """
    s = spec
    if with_items:
        # One aggregation: collect_set drops exact copies map-side, and collecting with
        # the sort key first lets the natural struct order sort by it. The metric is
        # then summed over the deduplicated items, not over the raw rows.
        ordered = F.array_sort(F.collect_set(F.struct(F.col(s.item_key).alias("__k"), *[F.col(c) for c in s.items])))
        out = facts.groupBy(s.key, s.period).agg(F.min(s.label).alias(s.label), ordered.alias("__items"))
        vals = F.transform("__items", lambda x: x[s.metric])
        out = (out.withColumn(s.items_col, F.transform("__items", lambda x: F.struct(*[x[c].alias(c) for c in s.items])))
               .withColumn("metric_sum", F.aggregate(F.filter(vals, lambda v: v.isNotNull()),
                                                     F.lit(0).cast("decimal(38,1)"),
                                                     lambda a, v: a + v))
               .withColumn("metric_n", F.size(F.filter(vals, lambda v: v.isNotNull())).cast("bigint"))
               .drop("__items"))
        out = out.withColumn("metric_sum", F.when(F.col("metric_n") > 0, F.col("metric_sum")))
    else:
        # Only the class is wanted: the slim projection dedups the same rows, because
        # equal (key, item_key) means equal rows.
        base = facts.select(s.key, s.label, s.period, s.item_key, s.metric).distinct()
        out = base.groupBy(s.key, s.period).agg(
            F.min(s.label).alias(s.label),
            F.sum(s.metric).alias("metric_sum"),
            F.count(s.metric).alias("metric_n"),
        )
    return (out.withColumn(f"avg_{s.metric}", (F.col("metric_sum").cast("double") / F.col("metric_n")))
            .withColumn(s.class_col, quality_class(F.col("metric_sum"), F.col("metric_n"), s.bands)))


def cumulative_backfill(facts: DataFrame, first: int, last: int, spec: CumulativeSpec = CumulativeSpec(),
                        with_items: bool = True) -> DataFrame:
    """Every snapshot from ``first`` to ``last`` in one pass.

    Equal to running ``cumulative_step`` once per period from an empty table: an entity
    appears from its first period with facts and never leaves; items accumulate in
    period order; the class is this period's, else carried from the last period that
    had one; ``is_active`` marks periods with facts. The label is taken from the first
    period and kept.
    """
    s = spec
    facts = facts.filter(F.col(s.period).between(first, last))
    roll = period_rollup(facts, s, with_items)
    tasks = -(-facts.count() // TASK_FACTS) if with_items else 1
    if tasks > 1:
        roll = roll.repartition(max(tasks, facts.sparkSession.sparkContext.defaultParallelism), s.key)
    w = Window.partitionBy(s.key).orderBy(s.period)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.col(s.key),
        F.first(s.label).over(run).alias(s.label),
        F.col(s.period),
        F.coalesce(F.lead(s.period).over(w) - 1, F.lit(last)).alias("__until"),
        F.last(s.class_col, ignorenulls=True).over(run).alias(s.class_col),
    ]
    if with_items:
        cols.append(F.flatten(F.collect_list(s.items_col).over(run)).alias(s.items_col))
    stretched = roll.select(*cols)
    # Each rolled-up period stands for itself and the inactive periods up to the next one.
    out = (stretched
           .withColumn(s.out_period, F.explode(F.sequence(F.col(s.period), F.col("__until"))))
           .withColumn(s.active_col, F.col(s.out_period) == F.col(s.period)))
    names = [s.key, s.label, s.out_period] + ([s.items_col] if with_items else []) + [s.class_col, s.active_col]
    return out.select(*[F.col(n) for n in names]).withColumn(s.out_period, F.col(s.out_period).cast("int"))


def cumulative_step(prev: DataFrame, facts: DataFrame, period: int, spec: CumulativeSpec = CumulativeSpec(),
                    item_type: T.DataType | None = None) -> DataFrame:
    """Snapshot ``period`` from snapshot ``period - 1`` (``prev``) and that period's facts.

    A full outer join on the key: the old label wins, old items come first and nothing
    is removed, the class is this period's when it has a rated fact and the old one
    otherwise, and ``is_active`` is true when the entity has a fact this period.

    Entities without a fact this period keep their row but for ``is_active``. They are told
    apart by the keys of the facts alone, which Spark broadcasts while they are few, so that
    most of the long item arrays are copied without a shuffle.
    """
    s = spec
    facts = facts.filter(F.col(s.period) == period)
    present = facts.select(s.key).distinct()
    idle = prev.join(present, s.key, "left_anti").withColumns({s.out_period: F.lit(period).cast("int"), s.active_col: F.lit(False)})
    ty = period_rollup(facts, s, True).alias("ty")
    ly = prev.join(present, s.key, "left_semi").alias("ly")
    if item_type is None:
        item_type = prev.schema[s.items_col].dataType.elementType
    j = ty.join(ly, F.col(f"ty.{s.key}") == F.col(f"ly.{s.key}"), "full")
    active = j.select(
        F.coalesce(F.col(f"ly.{s.key}"), F.col(f"ty.{s.key}")).alias(s.key),
        F.coalesce(F.col(f"ly.{s.label}"), F.col(f"ty.{s.label}")).alias(s.label),
        F.lit(period).cast("int").alias(s.out_period),
        concat_safe(F.col(f"ly.{s.items_col}"), F.col(f"ty.{s.items_col}"), item_type).alias(s.items_col),
        F.coalesce(F.col(f"ty.{s.class_col}"), F.col(f"ly.{s.class_col}")).alias(s.class_col),
        F.col(f"ty.{s.key}").isNotNull().alias(s.active_col),
    )
    return active.unionByName(idle.select(*active.columns))
