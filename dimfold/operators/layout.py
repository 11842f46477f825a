"""Partition sizes and on-disk layout measurement.

``partition_sizes`` reports the logical size of each partition of a DataFrame as it
is partitioned, computed on the executors by ``spark_partition_id()``; nothing but
the per-partition totals reaches the driver. ``layout_sweep`` writes each candidate
layout as Parquet and reads the byte size of the data files from the file metadata,
because the compression gained by clustering only shows in bytes on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Rows and JSON characters per partition 0..n-1 of ``df``, empty partitions as 0."""
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    sizes = (df.select(F.spark_partition_id().alias("partition_id"), F.length(row_json).alias("__chars"))
             .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("__chars").alias("chars")))
    spine = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return (spine.join(F.broadcast(sizes), "partition_id", "left")
            .select("partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("chars", F.lit(0)).cast("bigint").alias("chars")))


def bytes_on_disk(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet data files under ``path``."""
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("p"),
                                            F.col("_metadata.file_size").alias("s")).distinct()
    total = files.agg(F.sum("s")).first()[0]
    return int(total or 0)


SWEEP = T.StructType([
    T.StructField("sort_column", T.StringType()), T.StructField("num_partitions", T.IntegerType()),
    T.StructField("rows_written", T.LongType()), T.StructField("bytes_before", T.LongType()),
    T.StructField("bytes_after", T.LongType()),
])


def layout_sweep(spark: SparkSession, df: DataFrame, counts: list[int], columns: list[str], path: str) -> DataFrame:
    """For each partition count and column: hash-partition ``df`` on the column and write
    it, then sort each partition by the column and write again; report both sizes.

    ``df`` is written once first so that every layout starts from the same rows without
    recomputing them. ``best`` marks the layouts with the smallest sorted size.
    """
    base_path = f"{path}/input"
    df.write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    rows = base.count()
    results = []
    for n in counts:
        for c in columns:
            parted = base.repartition(n, c)
            before, after = f"{path}/{c}_{n}_unsorted", f"{path}/{c}_{n}_sorted"
            parted.write.mode("overwrite").parquet(before)
            parted.sortWithinPartitions(c).write.mode("overwrite").parquet(after)
            results.append((c, n, rows, bytes_on_disk(spark, before), bytes_on_disk(spark, after)))
    smallest = min(r[4] for r in results)
    schema = T.StructType(SWEEP.fields + [T.StructField("best", T.BooleanType())])
    return spark.createDataFrame([r + (r[4] == smallest,) for r in results], schema)
