"""Bucketed Parquet tables registered in the session catalog.

Tables bucketed alike on a join key are joined by sort-merge join without an
exchange on either side. Each table is first repartitioned on the key into a multiple
of the bucket count. Buckets and partitions use the same hash, so every task holds rows
of one bucket and writes one file, and large tables have more writers than buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write(df: DataFrame, name: str, path: str, key: str, buckets: int = 16) -> None:
    """Overwrite table ``name`` at ``path`` with ``df`` bucketed and sorted on ``key``."""
    writers = buckets * max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    (df.repartition(writers, key).write.format("parquet").mode("overwrite")
     .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name))


def bucket_count(spark: SparkSession, name: str) -> int | None:
    """Number of buckets recorded in the catalog for table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Num Buckets":
            return int(r["data_type"])
    return None
