"""Web activity facts from ``web_events``: device date lists, host date lists and the
monthly reduced host fact, each as a one-pass build and as a day-by-day load.

Tables kept by the loads (each change is a new published version, see
``sources.store``):

* ``user_devices_cumulated``: per (user_id, device_id) a map browser -> sorted dates,
  plus ``datelist_int``, the same dates as YYYYMMDD integers.
* ``hosts_cumulated``: per host the sorted dates with any hit.
* ``host_activity_reduced``: per (month, host) one slot per day for hits and distinct
  visitors; each month is its own versioned table, so a daily load rewrites one month.

Dates are calendar dates of ``event_time`` as stored (``timestamp_ntz``, no zone
shift). Range filters are written on the raw timestamp so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.dates import datelist_bitmask, datelist_int, in_days, midnight
from dimfold.operators import activity, checks, joins, merge
from dimfold.session import run_folder
from dimfold.sources.store import PartitionedTable, list_children, versioned
from dimfold.sources.tables import (HOST_ACTIVITY_REDUCED, HOSTS_CUMULATED,
                                    USER_DEVICES_CUMULATED, read_input, with_defaults)

JANUARY = ("2023-01-01", "2023-01-31")
DEVICE_KEYS = ["user_id", "device_id"]
BROWSER_KEYS = ["user_id", "device_id", "browser_type"]
REDUCED_METRICS = {"hits": "hit_array", "visitors": "unique_visitors_array"}

DEVICE_MAPS = T.StructType([f for f in USER_DEVICES_CUMULATED.fields if f.name != "datelist_int"])
REDUCED_MONTH = T.StructType([f for f in HOST_ACTIVITY_REDUCED.fields if f.name != "month"])


def web_events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "web_events")


def stage_by_day(reduced_rows: DataFrame, path: str) -> str:
    """Write rows already reduced to the day grain, partitioned by ``activity_date``.

    The daily loads replay history one day at a time. Reducing the events to the day
    grain in one pass and reading back one date folder per load scans the events once;
    filtering the raw events per day would read every row group whose time range
    overlaps the day, which late rows make many times the table.
    """
    # Gathered by day, or else every task would leave a file for each day.
    reduced_rows.hint("rebalance", F.col("activity_date")).write.mode("overwrite").partitionBy("activity_date").parquet(path)
    return path


def staged_day(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """The staged rows of ``day`` (an empty frame for a day without rows)."""
    from dimfold.sources.store import exists
    folder = f"{path}/activity_date={day.isoformat()}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema).withColumn("activity_date", F.lit(day))
    return spark.read.schema(schema).parquet(folder).withColumn("activity_date", F.lit(day))


def days(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def event_span(events: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar date of ``event_time`` (one small aggregate)."""
    r = events.agg(F.min(F.to_date("event_time")).alias("a"), F.max(F.to_date("event_time")).alias("b")).first()
    return r["a"], r["b"]


# ---------------------------------------------------------------- devices

def device_hits(events: DataFrame, first: str, last: str) -> DataFrame:
    """Hits with user, device, browser and time, on dates ``first..last`` inclusive."""
    return events.filter(activity.not_null(*BROWSER_KEYS, "event_time") & in_days(F.col("event_time"), first, last))


def device_lists(events: DataFrame, first: str = JANUARY[0], last: str = JANUARY[1]) -> DataFrame:
    return activity.date_lists(device_hits(events, first, last), BROWSER_KEYS, "event_time", "dates")


def device_maps(events: DataFrame, first: str = JANUARY[0], last: str = JANUARY[1]) -> DataFrame:
    return activity.date_maps(device_lists(events, first, last), DEVICE_KEYS, "browser_type", "dates",
                              "device_activity_datelist")


def with_datelist_int(maps: DataFrame) -> DataFrame:
    all_dates = F.flatten(F.map_values("device_activity_datelist"))
    return maps.withColumn("datelist_int", datelist_int(all_dates))


def device_datelist(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct January 2023 dates per (user, device, browser)."""
    return device_lists(web_events(spark, root))


def device_activity_map(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, device): browser -> sorted January 2023 dates."""
    return device_maps(web_events(spark, root))


def device_datelist_bitmask(spark: SparkSession, root: str, anchor: str = "2023-01-31", window: int = 32) -> DataFrame:
    """January 2023 activity per (user, device, browser) as one bit per day before ``anchor``."""
    lists = device_lists(web_events(spark, root))
    return lists.select(*BROWSER_KEYS, datelist_bitmask(F.col("dates"), anchor, window).alias("activity_bits"))


def device_active_days(spark: SparkSession, root: str, anchor: str = "2023-01-31") -> DataFrame:
    """Days with hits in the 7 and 28 days up to ``anchor`` per (user, device, browser).

    Read from the 32-day activity bitmask with ``bit_count`` of its low 7 and 28 bits,
    so weekly and monthly activity come from one integer per key instead of a rescan
    of the hits.
    """
    lists = device_lists(web_events(spark, root))
    bits = F.col("activity_bits")
    return (lists.select(*BROWSER_KEYS, datelist_bitmask(F.col("dates"), anchor, 32).alias("activity_bits"))
            .select(*BROWSER_KEYS,
                    F.bit_count(bits.bitwiseAND(F.lit((1 << 7) - 1))).cast("int").alias("active_days_7"),
                    F.bit_count(bits.bitwiseAND(F.lit((1 << 28) - 1))).cast("int").alias("active_days_28"))
            .withColumn("is_weekly_active", F.col("active_days_7") > 0)
            .withColumn("is_monthly_active", F.col("active_days_28") > 0))


def device_activity_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Browser -> dates maps as JSON text, dates as 'YYYY-MM-DD'."""
    maps = device_maps(web_events(spark, root))
    return maps.select(*DEVICE_KEYS, F.to_json("device_activity_datelist").alias("activity_json"))


def json_kind(raw: F.Column) -> F.Column:
    """JSON kind (object, array, string, number, boolean, null) of a JSON text."""
    t = F.upper(F.regexp_extract(F.schema_of_variant(F.parse_json(raw)), r"^([A-Z]+)", 1))
    return (F.when(t == "OBJECT", "object").when(t == "ARRAY", "array").when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean").when(t.isin("VOID", "NULL"), "null").otherwise("number"))


def parse_activity_json(exported: DataFrame) -> DataFrame:
    """One row per (user, device, browser, date) held in ``activity_json`` text."""
    members = exported.select(*DEVICE_KEYS, F.explode(F.from_json("activity_json", "map<string,string>"))
                              .alias("browser_type", "raw"))
    return members.select(*DEVICE_KEYS, "browser_type",
                          F.explode(F.from_json("raw", "array<string>")).alias("d"),
                          json_kind(F.col("raw")).alias("value_kind")) \
        .select(*DEVICE_KEYS, "browser_type", F.to_date("d").alias("activity_date"), "value_kind")


def device_activity_json_parse(spark: SparkSession, root: str) -> DataFrame:
    """Exported browser-date JSON read back to one row per date, with the value's JSON kind."""
    return parse_activity_json(device_activity_json_export(spark, root))


def device_store(spark: SparkSession, path: str, schema: T.StructType = USER_DEVICES_CUMULATED) -> PartitionedTable:
    return versioned(spark, f"{path}/user_devices_cumulated", schema)


def _stored_and_batch(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    events = web_events(spark, root)
    return device_maps(events, "2023-01-01", "2023-01-20"), device_maps(events, "2023-01-15", "2023-01-31")


def device_activity_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored maps (Jan 1-20) merged with a batch (Jan 15-31), written as the next version."""
    stored, batch = _stored_and_batch(spark, root)
    table = device_store(spark, run_folder(spark, "device_activity_merge"), DEVICE_MAPS)
    table.write(stored, 1)
    merged = activity.merge_maps(table.read_one(1), batch, DEVICE_KEYS, "device_activity_datelist")
    return table.write(merged, 2, unique=DEVICE_KEYS)


def device_activity_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """The batch inserted where the key is new; stored keys keep their old map."""
    stored, batch = _stored_and_batch(spark, root)
    return merge.insert_ignore(stored, batch, DEVICE_KEYS)


def device_datelist_int(spark: SparkSession, root: str) -> DataFrame:
    """Add ``datelist_int`` (default empty) to the stored maps and fill every row."""
    table_path = run_folder(spark, "device_datelist_int")
    v1 = device_store(spark, table_path, DEVICE_MAPS)
    v1.write(device_maps(web_events(spark, root)), 1)
    # The next version has the wider schema. Its default is stored with the column, so rows
    # written before the column existed read as having an empty list.
    wide = device_store(spark, table_path)
    wide.write(with_defaults(v1.read_one(1), USER_DEVICES_CUMULATED), 2, unique=DEVICE_KEYS)
    filled = with_datelist_int(wide.read_one(2))
    return wide.write(filled, 3, unique=DEVICE_KEYS).select(*DEVICE_KEYS, "datelist_int")


DEVICE_DAY = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("device_id", T.LongType()),
                           T.StructField("browser_type", T.StringType())])


def device_days(events: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct (user, device, browser, date) of the hits on ``first..last``."""
    hits = device_hits(events, first, last)
    return hits.select(*BROWSER_KEYS, F.to_date("event_time").alias("activity_date")).distinct()


def load_device_day(day_rows: DataFrame, table: PartitionedTable, day: dt.date) -> DataFrame:
    """Merge one day's (user, device, browser) rows into the latest stored version and
    publish the result as version ``day``."""
    prev = table.read_one(table.latest()).drop("datelist_int")
    lists = day_rows.groupBy(*BROWSER_KEYS).agg(F.array_sort(F.collect_set("activity_date")).alias("dates"))
    batch = activity.date_maps(lists, DEVICE_KEYS, "browser_type", "dates", "device_activity_datelist")
    merged = with_datelist_int(activity.merge_maps(prev, batch, DEVICE_KEYS, "device_activity_datelist"))
    return table.write(merged, table.next(), note=day.isoformat())


def daily_loads(table: PartitionedTable, day_list: list[dt.date], load) -> None:
    """Run ``load(day)`` for each day not yet loaded; a restart resumes.

    Versions count loads and carry the loaded day as their note, so days may come in any
    order and a corrected day may be loaded again.
    """
    done = set(table.notes().values())
    for d in day_list:
        if d.isoformat() not in done:
            load(d)


def user_devices_cumulated_load(spark: SparkSession, root: str) -> DataFrame:
    """January 2023 loaded one day at a time into an empty user_devices_cumulated."""
    folder = run_folder(spark, "user_devices_cumulated_load")
    stage = stage_by_day(device_days(web_events(spark, root), *JANUARY), f"{folder}/staged_days")
    table = device_store(spark, folder)
    daily_loads(table, days(*JANUARY), lambda d: load_device_day(staged_day(spark, stage, DEVICE_DAY, d), table, d))
    return table.read_one(table.latest())


def web_events_device_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each hit with its device's browser, OS and type; unknown devices give NULLs."""
    devices = read_input(spark, root, "devices")
    return joins.lookup(web_events(spark, root), devices, "device_id",
                        [F.col("browser_type").alias("device_browser_type"), "os_type", "device_type"])


def device_browser_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per device type: hits of known devices, and those whose browser differs from the
    device's own browser (compared as stored), for spotting shared or spoofed devices."""
    devices = read_input(spark, root, "devices")
    hits = web_events(spark, root).filter(F.col("browser_type").isNotNull())
    enriched = joins.lookup(hits, devices, "device_id",
                            [F.col("browser_type").alias("device_browser_type"), "device_type"], how="inner")
    return enriched.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("browser_type") != F.col("device_browser_type")).alias("mismatched_hits"))


def web_events_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact replays dropped."""
    return web_events(spark, root).distinct()


def web_events_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column, in one pass."""
    return checks.null_counts(web_events(spark, root))


# ---------------------------------------------------------------- hosts

def host_hits(events: DataFrame) -> DataFrame:
    return events.filter(activity.not_null("host", "event_time"))


def host_lists(events: DataFrame) -> DataFrame:
    return activity.date_lists(host_hits(events), ["host"], "event_time", "host_activity_datelist")


def host_datelist(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct dates with hits per host."""
    return host_lists(web_events(spark, root))


def host_store(spark: SparkSession, path: str) -> PartitionedTable:
    return versioned(spark, f"{path}/hosts_cumulated", HOSTS_CUMULATED)


def upsert_hosts(table: PartitionedTable, batch_events: DataFrame, version: int) -> DataFrame:
    """Unite a batch's dates with the latest stored lists; publish as ``version``."""
    return upsert_host_lists(table, host_lists(batch_events), version)


def upsert_host_lists(table: PartitionedTable, lists: DataFrame, version: int, note: str = "") -> DataFrame:
    """Unite (host, host_activity_datelist) rows with the latest stored lists."""
    prev = table.read_one(table.latest())
    merged = activity.merge_lists(prev, lists, ["host"], "host_activity_datelist")
    return table.write(merged, version, note=note)


HOST_DAY = T.StructType([T.StructField("host", T.StringType())])


def hosts_cumulated_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Lists before February 2023 upserted with the hits from 2023-01-25 on."""
    events = web_events(spark, root)
    cut, start = midnight("2023-02-01"), midnight("2023-01-25")
    table = host_store(spark, run_folder(spark, "hosts_cumulated_incremental"))
    table.write(host_lists(events.filter(F.col("event_time") < cut)), 1)
    return upsert_hosts(table, events.filter(F.col("event_time") >= start), 2)


def hosts_cumulated_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """hosts_cumulated built one day at a time over the whole event span."""
    events = web_events(spark, root)
    folder = run_folder(spark, "hosts_cumulated_daily_load")
    host_days = host_hits(events).select("host", F.to_date("event_time").alias("activity_date")).distinct()
    stage = stage_by_day(host_days, f"{folder}/staged_days")
    table = host_store(spark, folder)

    def load(d: dt.date) -> DataFrame:
        rows = staged_day(spark, stage, HOST_DAY, d)
        lists = rows.groupBy("host").agg(F.array_sort(F.collect_set("activity_date")).alias("host_activity_datelist"))
        return upsert_host_lists(table, lists, table.next(), d.isoformat())
    daily_loads(table, days(*event_span(events)), load)
    return table.read_one(table.latest())


# ---------------------------------------------------------------- reduced fact

def visitor_hits(events: DataFrame) -> DataFrame:
    return events.filter(activity.not_null("event_time", "host", "user_id"))


def daily(events: DataFrame) -> DataFrame:
    return activity.daily_metrics(visitor_hits(events), ["host"], "event_time", "user_id")


def host_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hits and exact distinct visitors per host and day."""
    return daily(web_events(spark, root))


def host_daily_visitors_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Hits and HyperLogLog++ distinct visitors per host and day (relative error ``rsd``)."""
    kept = visitor_hits(web_events(spark, root)).withColumn("activity_date", F.to_date("event_time"))
    return kept.groupBy("host", "activity_date").agg(
        F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("user_id", rsd).alias("approx_visitors"))


def host_monthly_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors and hits per (month, host).

    The reduced fact's daily visitor slots cannot be summed into a monthly distinct
    count; this is that count, computed in two phases like the daily one.
    """
    kept = visitor_hits(web_events(spark, root)).withColumn("month", F.trunc(F.to_date("event_time"), "month"))
    return kept.groupBy("month", "host").agg(F.count(F.lit(1)).alias("hits"),
                                             F.count_distinct("user_id").alias("visitors"))


def reduced(events: DataFrame, pad_to_31: bool = False) -> DataFrame:
    return activity.monthly_arrays(daily(events), ["host"], REDUCED_METRICS, pad_to_31)


def host_activity_reduced(spark: SparkSession, root: str) -> DataFrame:
    """Per (month, host): day-indexed hits and distinct visitors, one slot per day."""
    return reduced(web_events(spark, root))


def host_activity_reduced_padded(spark: SparkSession, root: str) -> DataFrame:
    """As host_activity_reduced with 31 slots, NULL past the month's end."""
    return reduced(web_events(spark, root), pad_to_31=True)


DAY_METRICS = T.StructType([T.StructField("host", T.StringType()), T.StructField("hits", T.LongType()),
                            T.StructField("visitors", T.LongType())])


class ReducedStore:
    """host_activity_reduced kept as one versioned table per month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path}/host_activity_reduced"

    def month(self, month: dt.date) -> PartitionedTable:
        return versioned(self.spark, f"{self.path}/month={month.isoformat()}", REDUCED_MONTH)

    def months(self) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(n.split("=", 1)[1]) for n in list_children(self.spark, self.path)
                      if n.startswith("month="))

    def loaded_days(self) -> set[str]:
        return {day for m in self.months() for day in self.month(m).notes().values()}

    def read(self) -> DataFrame:
        parts = []
        for m in self.months():
            t = self.month(m)
            if t.latest() is not None:
                parts.append(t.read_one(t.latest()).withColumn("month", F.lit(m)))
        if not parts:
            return self.spark.createDataFrame([], HOST_ACTIVITY_REDUCED)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*HOST_ACTIVITY_REDUCED.fieldNames())

    def load_day(self, events: DataFrame, day: dt.date, add: bool = False) -> DataFrame:
        """Fold one day's metrics, computed from ``events``, into its month."""
        return self.load_day_metrics(daily(events.filter(in_days(F.col("event_time"), day, day))), day, add)

    def load_day_metrics(self, day_metrics: DataFrame, day: dt.date, add: bool = False) -> DataFrame:
        """Fold one day's (host, activity_date, hits, visitors) rows into its month,
        as the month's next version.

        The day is replaced, also for hosts that no longer have hits on it; with ``add`` its
        values are added to the stored ones.
        """
        m = day.replace(day=1)
        t = self.month(m)
        prev = t.read_one(t.latest()).withColumn("month", F.lit(m))
        if not add:
            nxt = activity.set_days(prev, day_metrics, ["host"], REDUCED_METRICS, F.array(F.lit(day)))
            return t.write(nxt, t.next(), note=day.isoformat())
        todays = (day_metrics.withColumn("month", F.trunc("activity_date", "month"))
                  .withColumn("day", F.dayofmonth("activity_date")).drop("activity_date"))
        nxt = activity.set_day_slots(prev, todays, ["host"], REDUCED_METRICS, add)
        return t.write(nxt, t.next(), note=day.isoformat())


def host_activity_reduced_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """host_activity_reduced loaded one day at a time, replacing each day's slots."""
    events = web_events(spark, root)
    folder = run_folder(spark, "host_activity_reduced_daily_load")
    stage = stage_by_day(daily(events), f"{folder}/staged_days")
    store = ReducedStore(spark, folder)
    done = store.loaded_days()
    for d in days(*event_span(events)):
        if d.isoformat() not in done:
            store.load_day_metrics(staged_day(spark, stage, DAY_METRICS, d), d)
    return store.read()


def host_activity_reduced_additive(spark: SparkSession, root: str, replay: str = "2023-01-15") -> DataFrame:
    """The additive load: each day's counts added into the slots; ``replay`` loaded twice."""
    events = web_events(spark, root)
    folder = run_folder(spark, "host_activity_reduced_additive")
    stage = stage_by_day(daily(events), f"{folder}/staged_days")
    store = ReducedStore(spark, folder)
    seq = days(*event_span(events)) + [dt.date.fromisoformat(replay)]
    for d in seq:
        store.load_day_metrics(staged_day(spark, stage, DAY_METRICS, d), d, add=True)
    return store.read()


def host_reduced_unnest(spark: SparkSession, root: str) -> DataFrame:
    """Reduced arrays back to one row per host and day, zero days included."""
    r = host_activity_reduced(spark, root)
    z = r.select("month", "host", F.posexplode(F.arrays_zip("hit_array", "unique_visitors_array")).alias("i", "v"))
    return z.select("host", F.date_add("month", F.col("i")).alias("activity_date"),
                    F.col("v.hit_array").alias("hits"), F.col("v.unique_visitors_array").alias("visitors"))


def host_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hits, active days and peak daily visitors per host, from the reduced fact."""
    r = host_activity_reduced(spark, root)
    return r.select("month", "host",
                    F.aggregate("hit_array", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("hits"),
                    F.size(F.filter("hit_array", lambda x: x > 0)).cast("int").alias("active_days"),
                    F.array_max("unique_visitors_array").alias("peak_daily_visitors"))


def top_hosts_by_monthly_hits(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most hits per month; ties by host ascending.

    ``row_number() <= k`` per month is planned with a group limit on each map task
    before the shuffle, so a month's reducer receives at most k rows per task.
    """
    from pyspark.sql import Window
    hits = (visitor_hits(web_events(spark, root)).withColumn("month", F.trunc(F.to_date("event_time"), "month"))
            .groupBy("month", "host").agg(F.count(F.lit(1)).alias("hits")))
    w = Window.partitionBy("month").orderBy(F.col("hits").desc(), F.col("host").asc())
    return hits.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("month", "rank", "host", "hits")
