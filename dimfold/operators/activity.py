"""Activity facts: date lists, per-category date maps and monthly reduced arrays.

Shuffle plan: every builder aggregates with partial aggregation before its shuffle
(``collect_set`` of dates, counts), so a hot key - a crawler user, a dominant host -
arrives at its reducer as at most one small buffer per map task instead of its raw
rows. Distinct visitors are counted in two phases, first keyed by (group, user) and
then by group, so no task holds a hot group's raw user ids. Merges with stored state
are full outer joins on the key of already-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.arrays import merge_date_maps, union_sorted
from dimfold.functions.dates import day_of, days_in_month, month_start


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def date_lists(events: DataFrame, keys: list[str], ts: str, out: str = "dates") -> DataFrame:
    """Ascending distinct calendar dates of ``ts`` per ``keys``."""
    return events.groupBy(*keys).agg(F.array_sort(F.collect_set(day_of(F.col(ts)))).alias(out))


def date_maps(lists: DataFrame, keys: list[str], category: str, dates: str, out: str) -> DataFrame:
    """Per ``keys``: a map from each ``category`` value to its date list."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(category), F.col(dates))))
    return lists.groupBy(*keys).agg(F.map_from_entries(entries).alias(out))


def merge_lists(stored: DataFrame, batch: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Ascending distinct union of the lists per key; keys on one side keep their list."""
    j = stored.alias("s").join(batch.alias("b"), keys, "full")
    return j.select(*keys, union_sorted(F.col(f"s.{col}"), F.col(f"b.{col}"), T.DateType()).alias(col))


def merge_maps(stored: DataFrame, batch: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Per key and map entry, the ascending distinct union of both sides' dates."""
    j = stored.alias("s").join(batch.alias("b"), keys, "full")
    return j.select(*keys, merge_date_maps(F.col(f"s.{col}"), F.col(f"b.{col}")).alias(col))


def daily_metrics(events: DataFrame, keys: list[str], ts: str, user: str) -> DataFrame:
    """Hits (rows) and exact distinct ``user`` per ``keys`` and calendar date."""
    return (events.withColumn("activity_date", day_of(F.col(ts)))
            .groupBy(*keys, "activity_date")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct(user).alias("visitors")))


def _day_array(values: Column, n: Column, pad_to_31: bool) -> Column:
    """Slots 1..n of a day -> value map, 0 where a day is missing; NULL past n when padded."""
    if pad_to_31:
        return F.transform(F.sequence(F.lit(1), F.lit(31)),
                           lambda i: F.when(i <= n, F.coalesce(F.try_element_at(values, i), F.lit(0).cast("bigint"))))
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.coalesce(F.try_element_at(values, i), F.lit(0).cast("bigint")))


def monthly_arrays(daily: DataFrame, keys: list[str], metrics: dict[str, str], pad_to_31: bool = False) -> DataFrame:
    """One row per (month, keys): for each metric a day-indexed array of that month.

    ``daily`` has ``activity_date`` and the metric columns; ``metrics`` maps each metric
    column to its array column. Arrays have one slot per day of the month (28 to 31),
    or always 31 with NULL past the month's end when ``pad_to_31``.
    """
    d = daily.withColumn("month", month_start(F.col("activity_date"))).withColumn("day", F.dayofmonth("activity_date"))
    aggs = [F.map_from_entries(F.collect_list(F.struct(F.col("day"), F.col(m).cast("bigint")))).alias(f"__{m}")
            for m in metrics]
    g = d.groupBy("month", *keys).agg(*aggs)
    n = days_in_month(F.col("month"))
    return g.select("month", *keys, *[_day_array(F.col(f"__{m}"), n, pad_to_31).alias(a) for m, a in metrics.items()])


def set_day_slots(stored: DataFrame, day: DataFrame, keys: list[str], metrics: dict[str, str], add: bool = False) -> DataFrame:
    """Fold one day's values into stored month arrays.

    ``day`` has one row per (month, keys) with ``day`` (1-based) and the metric
    columns. The day's slot is replaced by the new value, or increased by it when
    ``add``; other slots stay. A key not stored starts as a month of zeros.
    """
    j = stored.alias("s").join(day.alias("d"), ["month", *keys], "full")
    n = days_in_month(F.col("month"))
    zeros = F.transform(F.sequence(F.lit(1), n), lambda _i: F.lit(0).cast("bigint"))
    slot = F.col("d.day")

    def updater(new: Column):
        def update(x, i):
            hit = slot.isNotNull() & (i + 1 == slot)
            return F.when(hit, (x + new) if add else new).otherwise(x)
        return update

    out = [F.transform(F.coalesce(F.col(f"s.{a}"), zeros), updater(F.col(f"d.{m}").cast("bigint"))).alias(a)
           for m, a in metrics.items()]
    return j.select("month", *keys, *out)


def set_days(stored: DataFrame, daily: DataFrame, keys: list[str], metrics: dict[str, str], days: Column) -> DataFrame:
    """Replace whole days in stored month arrays.

    ``daily`` has one row per (activity_date, keys) with the metric columns and covers every
    date of the array ``days`` completely: a key without a row on such a date gets 0 there.
    Other dates keep their slots. A key left without any value other than 0 disappears.
    """
    new = monthly_arrays(daily, keys, metrics).alias("n")
    joined = stored.alias("s").join(new, ["month", *keys], "full")
    zeros = F.transform(F.sequence(F.lit(1), days_in_month(F.col("month"))), lambda _: F.lit(0).cast("bigint"))

    def merged(array: str) -> Column:
        old, given = F.coalesce(F.col(f"s.{array}"), zeros), F.coalesce(F.col(f"n.{array}"), zeros)
        return F.transform(old, lambda x, i: F.when(F.array_contains(days, F.date_add(F.col("month"), i)), F.get(given, i)).otherwise(x))

    out = joined.select("month", *keys, *[merged(array).alias(array) for array in metrics.values()])
    return out.filter(" OR ".join(f"exists({array}, x -> x <> 0)" for array in metrics.values()))
