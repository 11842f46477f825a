"""The three web tables kept together: loaded by day of arrival, and restated after deletions.

``user_devices_cumulated`` and ``hosts_cumulated`` are versioned as wholes;
``host_activity_reduced`` has editions per month, so a load rewrites only the months whose
days it changes. Hits arrive up to days late, and a day's distinct visitors cannot be added
up over batches, unless each visitor counts only in the first batch that brings them. So the
job also keeps the hits per date, host, user and batch, finds those firsts for all waiting
batches in one pass, and sums every date that a batch touches anew. The hits of one arrival
date do not change. Nothing is added to a stored value, which makes it harmless to load a
batch twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import activity, merge
from dimfold.plans import web
from dimfold.session import run_folder
from dimfold.sources.store import EditedTable, list_children, versioned
from dimfold.sources.tables import INPUT_SCHEMAS, USER_DEVICES_CUMULATED, read_input, with_defaults

HIT = T.StructType([f for f in INPUT_SCHEMAS["web_events"].fields if f.name in ("user_id", "device_id", "browser_type", "host", "event_time")])
USER_HITS = T.StructType([T.StructField("host", T.StringType()), T.StructField("user_id", T.LongType()), T.StructField("hits", T.LongType()),
                          T.StructField("activity_date", T.DateType()), T.StructField("batch", T.DateType())])
BATCH_COUNTS = T.StructType([T.StructField("host", T.StringType()), T.StructField("batch", T.DateType()), T.StructField("hits", T.LongType()),
                             T.StructField("visitors", T.LongType()), T.StructField("activity_date", T.DateType())])


# The note of a table's empty first version; later ones carry the batch they loaded.
CREATED = "created"


class WebWarehouse:
    """The web tables below one folder, with the stored hits and batches they are built from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.events = versioned(spark, f"{path}/web_events", INPUT_SCHEMAS["web_events"])
        self.devices, self.hosts = web.device_store(spark, path), web.host_store(spark, path)
        self.reduced = EditedTable(spark, f"{path}/host_activity_reduced", web.REDUCED_MONTH, "month", T.DateType())
        self.user_hits = f"{path}/host_user_hits"

    def create(self) -> None:
        """Publish the device and host tables empty, with their declared columns, unless they exist."""
        for table in (self.devices, self.hosts):
            if table.latest() is None:
                table.write(self.spark.createDataFrame([], table.schema), 1, note=CREATED)

    def _write_months(self, rows: DataFrame, months: list[dt.date]) -> None:
        self.reduced.write(rows, months, unique=["month", "host"])

    def _dates(self, path: str, schema: T.StructType, dates: Iterable[dt.date]) -> DataFrame | None:
        """Rows of the given dates in a folder laid out by ``activity_date``; None if there are none."""
        present = set(list_children(self.spark, path))
        folders = [f"{path}/activity_date={d}" for d in dates if f"activity_date={d}" in present]
        return self.spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else None

    def count_batches(self, dates: Iterable[dt.date], loaded: list[dt.date], waiting: list[dt.date]) -> str:
        """Hits and new visitors per host, date and batch, for ``dates``; the folder that holds them.

        A visitor of a host and date is new in the first batch with a hit of theirs, where the
        ``loaded`` batches come before those ``waiting``. Summed over the batches loaded
        at any moment, they are the distinct visitors.
        """
        path = run_folder(self.spark, "web_batch_counts")
        known = self._dates(self.user_hits, USER_HITS, dates)
        if known is not None:
            order = Window.partitionBy("host", "activity_date", "user_id").orderBy(F.col("batch").isin(loaded).desc(), "batch")
            firsts = known.filter(F.col("batch").isin(loaded + waiting)).withColumn("nth", F.row_number().over(order))
            counts = firsts.groupBy("host", "activity_date", "batch").agg(F.sum("hits").alias("hits"), F.count_if(F.col("nth") == 1).alias("visitors"))
            counts.hint("rebalance", F.col("activity_date")).write.partitionBy("activity_date").parquet(path)
        return path

    def load(self, hits: DataFrame, batch: dt.date, dates: list[dt.date], counted: list[dt.date], counts: str, window: tuple[str, str] = web.JANUARY) -> None:
        """Bring one batch of hits, which happened on ``dates``, into all three tables.

        ``counted`` lists the batches that count in the folder ``counts`` (see
        ``count_batches``): those loaded before and this one. Device lists cover ``window`` only.
        """
        known = self._dates(counts, BATCH_COUNTS, dates)
        if known is not None:
            daily = known.filter(F.col("batch").isin(counted)).groupBy("host", "activity_date").agg(F.sum("hits").alias("hits"), F.sum("visitors").alias("visitors"))
            months = sorted({d.replace(day=1) for d in dates})
            self._write_months(activity.set_days(self.reduced.read(months), daily, ["host"], web.REDUCED_METRICS, F.array(*map(F.lit, dates))), months)

        if any(window[0] <= d.isoformat() <= window[1] for d in dates):
            stored = self.devices.read_one(self.devices.latest())
            maps = web.device_maps(hits, *window)
            changed = activity.merge_maps(stored.join(maps, web.DEVICE_KEYS, "left_semi").drop("datelist_int"), maps, web.DEVICE_KEYS, "device_activity_datelist")
            rows = web.with_datelist_int(with_defaults(changed, USER_DEVICES_CUMULATED))
            self.devices.write(merge.upsert(stored, rows, web.DEVICE_KEYS), self.devices.next(), unique=web.DEVICE_KEYS, note=batch.isoformat())

        lists = activity.merge_lists(self.hosts.read_one(self.hosts.latest()), web.host_lists(hits), ["host"], "host_activity_datelist")
        self.hosts.write(lists, self.hosts.next(), unique=["host"], note=batch.isoformat())

    def load_arrivals(self, events: DataFrame, again: list[dt.date] | None = None) -> None:
        """Load all hits by their date of arrival, from the first date not yet loaded on.

        Dates in ``again`` are loaded once more. One pass lays the hits out by arrival date and
        another counts them per user, so each load reads only what its own batch touches.
        """
        self.create()
        done = {dt.date.fromisoformat(note) for note in self.hosts.notes().values() if note != CREATED} - set(again or [])
        new = events.select(*HIT.fieldNames(), F.to_date("received_at").alias("batch")).filter(~F.col("batch").isin(list(done)))
        staged = run_folder(self.spark, "web_arrivals")
        new.hint("rebalance", F.col("batch")).write.partitionBy("batch").parquet(staged)
        hits = self.spark.read.schema(T.StructType([*HIT.fields, T.StructField("batch", T.DateType())])).parquet(staged).withColumn("activity_date", F.to_date("event_time"))
        (web.visitor_hits(hits).groupBy("host", "user_id", "activity_date", "batch").agg(F.count(F.lit(1)).alias("hits")).hint("rebalance", F.col("activity_date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("activity_date", "batch").parquet(self.user_hits))
        # One row per arrival date: the few dates on which its hits happened.
        arrivals = hits.groupBy("batch").agg(F.sort_array(F.collect_set("activity_date")).alias("dates")).orderBy("batch").collect()
        touched = sorted({d for _, dates in arrivals for d in dates})
        counts = self.count_batches(touched, sorted(done), [batch for batch, _ in arrivals])
        for batch, dates in arrivals:
            done.add(batch)
            self.load(self.spark.read.schema(HIT).parquet(f"{staged}/batch={batch}"), batch, dates, sorted(done), counts)

    def activity_by_date(self) -> DataFrame:
        """Active hosts and devices, hits and daily visitors per date, read from the three tables."""
        hosts = self.hosts.read_one(self.hosts.latest()).select(F.explode("host_activity_datelist").alias("activity_date"))
        devices = self.devices.read_one(self.devices.latest()).select(F.explode("datelist_int").alias("day")).select(
            F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("activity_date"))
        slots = self.reduced.read().select("month", F.posexplode(F.arrays_zip("hit_array", "unique_visitors_array")).alias("i", "v"))
        daily = slots.groupBy(F.date_add("month", F.col("i")).alias("activity_date")).agg(F.sum("v.hit_array").alias("hits"), F.sum("v.unique_visitors_array").alias("host_visitors"))
        active = (hosts.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_hosts"))
                  .join(devices.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_devices")), "activity_date", "full"))
        return active.join(daily, "activity_date", "left").na.fill(0).select("activity_date", "active_hosts", "active_devices", "hits", "host_visitors")

    def build(self, events: DataFrame) -> None:
        """Store ``events`` and build all three tables from them in one pass each."""
        self._publish(events)
        self.devices.write(web.with_datelist_int(web.device_maps(events)), self.devices.next(), unique=web.DEVICE_KEYS)
        self.events.write(events, self.events.next())

    def _publish(self, events: DataFrame) -> None:
        """Both host tables anew from ``events``; months without a remaining hit become empty."""
        reduced = web.reduced(events)
        months = {r[0] for r in reduced.select("month").distinct().collect()} | {dt.date.fromisoformat(m) for m in self.reduced.editions()}
        self._write_months(reduced, sorted(months))
        self.hosts.write(web.host_lists(events), self.hosts.next(), unique=["host"])

    def remove_devices(self, devices: DataFrame) -> DataFrame:
        """Delete the hits of ``devices`` (device_id) from the stored events and from every table.

        A device's rows in user_devices_cumulated rest on its own hits alone and are deleted
        by key; the host tables are built again from the hits that stay. The events are
        published last: a removal that stops before starts over, and one that is run again
        finds nothing to do. Returns hits and daily visitors per month and host, before and after.
        """
        before = self.reduced.read()
        events = self.events.read_one(self.events.latest())
        if not events.join(devices, "device_id", "left_semi").isEmpty():
            kept = merge.delete_where_in(events, devices, ["device_id"])
            self._publish(kept)
            stored = self.devices.read_one(self.devices.latest())
            self.devices.write(merge.delete_where_in(stored, devices, ["device_id"]), self.devices.next(), unique=web.DEVICE_KEYS)
            self.events.write(kept, self.events.next())

        def totals(table: DataFrame, when: str) -> DataFrame:
            sums = {"hits": "hit_array", "visitor_days": "unique_visitors_array"}
            return table.select("month", "host", *[F.expr(f"aggregate({array}, 0L, (a, x) -> a + x)").alias(f"{name}_{when}") for name, array in sums.items()])

        both = totals(before, "before").join(totals(self.reduced.read(), "after"), ["month", "host"], "left").na.fill(0)
        return both.select("month", "host", "hits_before", "hits_after", "visitor_days_before", "visitor_days_after")


def web_warehouse_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the hits of every arrival date into empty web tables; their activity per date."""
    warehouse = WebWarehouse(spark, run_folder(spark, "web_warehouse_daily_job"))
    warehouse.load_arrivals(web.web_events(spark, root))
    return warehouse.activity_by_date()


def crawler_traffic_removal(spark: SparkSession, root: str) -> DataFrame:
    """Delete the hits of crawler devices everywhere; what each host loses per month."""
    warehouse = WebWarehouse(spark, run_folder(spark, "crawler_traffic_removal"))
    warehouse.build(web.web_events(spark, root))
    crawlers = read_input(spark, root, "devices").filter("device_type = 'Spider'").select("device_id")
    return warehouse.remove_devices(crawlers)


WEB_WAREHOUSE_DAILY_JOB_SQL = """
WITH e AS (SELECT *, CAST(event_time AS DATE) AS activity_date FROM web_events WHERE event_time IS NOT NULL),
h AS (SELECT activity_date, count(DISTINCT host) AS active_hosts FROM e WHERE host IS NOT NULL GROUP BY 1),
d AS (SELECT activity_date, count(DISTINCT (user_id, device_id)) AS active_devices FROM e
      WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND browser_type IS NOT NULL
        AND activity_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY 1),
v AS (SELECT activity_date, count(*) AS hits, count(DISTINCT (host, user_id)) AS host_visitors FROM e
      WHERE host IS NOT NULL AND user_id IS NOT NULL GROUP BY 1)
SELECT activity_date, coalesce(active_hosts, 0) AS active_hosts, coalesce(active_devices, 0) AS active_devices,
       coalesce(hits, 0) AS hits, coalesce(host_visitors, 0) AS host_visitors
FROM h FULL JOIN d USING (activity_date) LEFT JOIN v USING (activity_date)"""

CRAWLER_TRAFFIC_REMOVAL_SQL = """
WITH e AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, host, CAST(event_time AS DATE) AS d, user_id,
         coalesce(device_id IN (SELECT device_id FROM devices WHERE device_type = 'Spider'), false) AS crawler
  FROM web_events WHERE event_time IS NOT NULL AND host IS NOT NULL AND user_id IS NOT NULL)
SELECT month, host, count(*) AS hits_before, count(*) FILTER (NOT crawler) AS hits_after,
       count(DISTINCT (d, user_id)) AS visitor_days_before, count(DISTINCT (d, user_id)) FILTER (NOT crawler) AS visitor_days_after
FROM e GROUP BY month, host"""
