"""An archive of page hits that later loads read by day.

Hits come in batches, one for each date of arrival, and each batch is laid out by the date
its hits happened on:

    {root}/web_archive/received_on=2023-01-05/event_date=2023-01-04/part-*.parquet

An exact copy of a hit has the same time of arrival, so copies always meet within one batch
and a batch never has to look at another. Loading a batch again replaces its own folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.plans.web import web_events
from dimfold.session import run_folder
from dimfold.sources.store import PartitionedTable, exists
from dimfold.sources.tables import INPUT_SCHEMAS

HIT = INPUT_SCHEMAS["web_events"]
# ``copies`` counts the rows of the batch that a stored hit stands for.
ARCHIVED = T.StructType([*HIT.fields, T.StructField("copies", T.LongType()), T.StructField("event_date", T.DateType())])


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{path}/web_archive", ARCHIVED, "received_on", T.DateType(), inner=("event_date",))


def load_batches(events: DataFrame, archive: PartitionedTable, again: Iterable[dt.date] = ()) -> None:
    """Archive every date of arrival not yet loaded, in order, and those in ``again`` once more.

    One pass lays the hits out by date of arrival, so each batch reads its own hits only,
    in whatever order ``events`` are stored.
    """
    spark, done = events.sparkSession, set(archive.published()) - {day.isoformat() for day in again}
    arrived = {r[0] for r in events.select(F.to_date("received_at")).distinct().collect()} | set(again)
    due = [day for day in sorted(arrived) if day.isoformat() not in done]
    staged = run_folder(spark, "archive_arrivals")
    if due:
        (events.withColumn("received_on", F.to_date("received_at")).filter(F.col("received_on").isin(due)).hint("rebalance", F.col("received_on"))
         .write.partitionBy("received_on").parquet(staged))
    for day in due:
        folder = f"{staged}/received_on={day.isoformat()}"
        hits = spark.read.schema(HIT).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], HIT)
        batch = hits.groupBy(*HIT.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
        archive.write(batch.withColumn("event_date", F.to_date("event_time")).hint("rebalance", F.col("event_date")), day)


def archived_days(archive: PartitionedTable) -> DataFrame:
    """Stored hits, left out copies, late hits and the last arrival of every day in the archive."""
    return archive.read().groupBy("event_date").agg(
        F.count(F.lit(1)).alias("hits"), (F.sum("copies") - F.count(F.lit(1))).alias("replays"),
        F.count_if(F.to_date("received_at") > F.col("event_date")).alias("late_hits"), F.max("received_at").alias("last_received"))


def web_events_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all hits, one day of arrival at a time; what the archive holds per day."""
    archive = archive_table(spark, run_folder(spark, "web_events_archive_job"))
    load_batches(web_events(spark, root), archive)
    return archived_days(archive)


WEB_EVENTS_ARCHIVE_JOB_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM web_events GROUP BY ALL)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS hits, CAST(sum(copies) - count(*) AS BIGINT) AS replays,
       count(*) FILTER (CAST(received_at AS DATE) > CAST(event_time AS DATE)) AS late_hits, max(received_at) AS last_received
FROM d GROUP BY 1"""
