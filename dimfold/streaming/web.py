"""Structured Streaming jobs that keep the web activity tables current.

Each job reads ``web_events`` as a file stream and upserts its table after every
micro-batch with ``foreachBatch``. The table is a versioned store (``sources.store``)
whose version ``b + 1`` is the state after batch ``b``:

* the batch reads version ``b`` (the state before it), never "the latest", so a
  batch that is run again after a failure computes the same result;
* a batch whose version is already published is skipped, so nothing is applied twice;
* the stream's checkpoint records which files each batch read, so after a stop the
  query resumes with the first batch not yet committed and loses no rows.

No watermark is used: late rows are merged like any other, never dropped, and the
tables are exact whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import activity
from dimfold.plans import web
from dimfold.sources.store import PartitionedTable, exists, versioned
from dimfold.sources.tables import HOST_ACTIVITY_REDUCED, INPUT_SCHEMAS

SEEN = T.StructType([T.StructField("host", T.StringType()), T.StructField("activity_date", T.DateType()),
                     T.StructField("user_id", T.LongType())])


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """``web_events`` files under ``source`` read as a stream, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(INPUT_SCHEMAS["web_events"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def run(stream: DataFrame, apply, checkpoint: str) -> None:
    """Drive ``apply(batch, batch_id)`` over everything available now, then stop."""
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _committed(table: PartitionedTable, batch_id: int) -> bool:
    return (batch_id + 1) in table.published()


def host_datelist_stream(spark: SparkSession, source: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """hosts_cumulated maintained from the event stream; returns the final table."""
    table = web.host_store(spark, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _committed(table, batch_id):
            return
        prev = table.read_one(batch_id) if batch_id else table.read_one(None)
        merged = activity.merge_lists(prev, web.host_lists(batch), ["host"], "host_activity_datelist")
        table.write(merged, batch_id + 1)

    run(event_stream(spark, source, files_per_batch), apply, f"{path}/_checkpoints/hosts_cumulated")
    return table.read_one(table.latest())


def device_activity_stream(spark: SparkSession, source: str, path: str, first: str = web.JANUARY[0],
                           last: str = web.JANUARY[1], files_per_batch: int = 1) -> DataFrame:
    """user_devices_cumulated for ``first..last`` maintained from the event stream."""
    table = web.device_store(spark, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _committed(table, batch_id):
            return
        prev = (table.read_one(batch_id) if batch_id else table.read_one(None)).drop("datelist_int")
        merged = activity.merge_maps(prev, web.device_maps(batch, first, last), web.DEVICE_KEYS,
                                     "device_activity_datelist")
        table.write(web.with_datelist_int(merged), batch_id + 1)

    run(event_stream(spark, source, files_per_batch), apply, f"{path}/_checkpoints/user_devices_cumulated")
    return table.read_one(table.latest())


def host_activity_reduced_stream(spark: SparkSession, source: str, path: str, files_per_batch: int = 1) -> DataFrame:
    """host_activity_reduced maintained from the event stream, exact across batches.

    Hits add up across batches. Distinct visitors do not, so the job keeps the
    distinct (host, date, user) triples seen so far, laid out as
    ``activity_date=D/batch=N``: a batch reads only the folders of its own dates and
    adds to a day's visitor slot only the users it is first to bring. Rewriting a
    batch's folders (dynamic partition overwrite) makes a rerun of that batch harmless.
    """
    reduced = versioned(spark, f"{path}/host_activity_reduced", HOST_ACTIVITY_REDUCED)
    seen_path = f"{path}/host_day_visitors"

    def seen(dates: list, cond) -> DataFrame:
        """Stored triples of ``dates`` from the batches chosen by ``cond``."""
        paths = [f"{seen_path}/activity_date={d.isoformat()}" for d in dates]
        paths = [p for p in paths if exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], SEEN)
        schema = T.StructType(SEEN.fields + [T.StructField("batch", T.LongType())])
        old = spark.read.schema(schema).option("basePath", seen_path).parquet(*paths)
        return old.filter(cond(F.col("batch"))).select(*SEEN.fieldNames())

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _committed(reduced, batch_id):
            return
        kept = web.visitor_hits(batch).withColumn("activity_date", F.to_date("event_time"))
        triples = kept.groupBy("host", "activity_date", "user_id").agg(F.count(F.lit(1)).alias("hits"))
        # The days a batch touches are few, so their list is small enough to hold here.
        dates = [r[0] for r in triples.select("activity_date").distinct().collect()]
        earlier = seen(dates, lambda b: b < batch_id)
        fresh = triples.join(earlier, ["host", "activity_date", "user_id"], "left_anti")
        (fresh.select("host", "user_id", "activity_date", F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("activity_date", "batch").parquet(seen_path))
        new_users = seen(dates, lambda b: b == batch_id).groupBy("host", "activity_date").agg(F.count(F.lit(1)).alias("visitors"))
        day_hits = triples.groupBy("host", "activity_date").agg(F.sum("hits").alias("hits"))
        delta = (day_hits.join(new_users, ["host", "activity_date"], "left")
                 .select("host", "activity_date", "hits", F.coalesce("visitors", F.lit(0)).alias("visitors")))
        prev = reduced.read_one(batch_id) if batch_id else reduced.read_one(None)
        reduced.write(add_days(prev, delta), batch_id + 1)

    run(event_stream(spark, source, files_per_batch), apply, f"{path}/_checkpoints/host_activity_reduced")
    return reduced.read_one(reduced.latest())


def add_days(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per (host, date) hits and visitors into the stored month arrays.

    The delta may span many days: it is turned into month arrays of its own (zeros
    elsewhere) and added slot by slot to the stored arrays of the same (month, host).
    """
    inc = activity.monthly_arrays(delta, ["host"], web.REDUCED_METRICS)
    j = stored.alias("s").join(inc.alias("d"), ["month", "host"], "full")
    out = []
    for a in web.REDUCED_METRICS.values():
        s, d = F.col(f"s.{a}"), F.col(f"d.{a}")
        out.append(F.when(s.isNull(), d).when(d.isNull(), s).otherwise(F.zip_with(s, d, lambda x, y: x + y)).alias(a))
    return j.select("month", "host", *out)
