"""Partitioned Parquet tables with published partitions, on any Hadoop file system.

Parquet has no row-level updates and a path cannot be overwritten while it is read,
so every change of a stateful table is written as a new immutable partition:

    {root}/actors/current_year=2021/part-*.parquet    a yearly snapshot
    {root}/hosts_cumulated/v=20230105/part-*.parquet  a version of the whole table

A partition counts only once its ``_PUBLISHED`` marker exists. The marker is written
after the data files are committed and after unique keys and the caller's checks pass on
the written files, so a writer that dies half way, or data that breaks a constraint, leaves
nothing a reader picks up. Rewriting a partition replaces it, which makes reruns
harmless, and the published partitions tell a restarted job where to resume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.checks import ConstraintError

MARKER = "_PUBLISHED"
# Up to so many partitions are written without gathering their rows first.
FEW = 3


def guarded(df: DataFrame, unique: list[str] | None = None, domains: dict[str, list[str]] | None = None) -> DataFrame:
    """``df`` with assertions evaluated by the job that writes it.

    A row whose ``domains`` column holds a value outside its labels, or whose
    ``unique`` key holds a NULL, makes the task fail with ``raise_error``, so the write
    fails and the partition is never published. Whether a key is shared with another row
    is found on the written files (``check_unique``).
    """
    for c, labels in (domains or {}).items():
        ok = F.col(c).isNull() | F.col(c).isin(*labels)
        df = df.withColumn(c, F.when(ok, F.col(c)).otherwise(F.raise_error(F.concat(F.lit(f"{c} outside {labels}: "), F.col(c)))))
    if unique:
        missing = F.greatest(*[F.col(k).isNull() for k in unique], F.lit(False))
        df = df.filter(F.when(missing, F.raise_error(F.lit(f"key {unique} holds NULL"))).otherwise(F.lit(True)))
    return df


def check_unique(written: DataFrame, unique: list[str] | None) -> None:
    """An error when two rows of the ``written`` files share a key.

    Only the key columns are read and shuffled, however wide the rows are.
    """
    if unique and (written.groupBy(*unique).count().agg(F.max("count")).first()[0] or 0) > 1:
        raise ConstraintError(f"key {unique} is not unique")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def remove_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, False)


Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table split by one column whose partitions are published one by one.

    ``schema`` holds the data columns; ``column`` (of type ``column_type``) is carried
    by the folder names only. Within a partition the files may be split once more, by the
    columns ``inner`` of ``schema``; readers that filter on these skip the other folders.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    column: str
    column_type: T.DataType = T.IntegerType()
    inner: tuple[str, ...] = ()

    def _ppath(self, value) -> str:
        return f"{self.path}/{self.column}={value}"

    def _parse(self, text: str):
        if isinstance(self.column_type, (T.IntegerType, T.LongType)):
            return int(text)
        return text

    def notes(self) -> dict:
        """The note each published partition was written with."""
        fs, _ = _fs(self.spark, self.path)
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        found = {}
        for v in self.published():
            stream = fs.open(_fs(self.spark, f"{self._ppath(v)}/{MARKER}")[1])
            found[v] = read(stream, "UTF-8")
            stream.close()
        return found

    def next(self) -> int:
        """The number after the highest published one, from 1."""
        return (self.latest() or 0) + 1

    def unpublish_after(self, value) -> None:
        """Withdraw the partitions that were built on ``value`` or on a later one."""
        self.unpublish(lambda v: v > value)

    def unpublish(self, chosen: Callable) -> None:
        """Withdraw the published partitions whose value is ``chosen``."""
        for v in self.published():
            if chosen(v):
                remove_marker(self.spark, f"{self._ppath(v)}/{MARKER}")

    def published(self) -> list:
        """Values of the published partitions, ascending (one listing call)."""
        fs, p = _fs(self.spark, f"{self.path}/{self.column}=*/{MARKER}")
        found = fs.globStatus(p) or []
        prefix = f"{self.column}="
        return sorted(self._parse(st.getPath().getParent().getName()[len(prefix):]) for st in found)

    def latest(self):
        values = self.published()
        return values[-1] if values else None

    def full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(self.column, self.column_type)])

    def read(self, values: Iterable | None = None, with_column: bool = True) -> DataFrame:
        """Rows of the given published partitions (all by default), in one scan."""
        values = self.published() if values is None else list(values)
        if not values:
            empty = self.spark.createDataFrame([], self.full_schema())
            return empty if with_column else empty.drop(self.column)
        df = (self.spark.read.schema(self.full_schema()).option("basePath", self.path)
              .parquet(*[self._ppath(v) for v in values]))
        return df if with_column else df.drop(self.column)

    def read_one(self, value) -> DataFrame:
        """One published partition without the partition column.

        None stands for the state before the first partition and is empty. A partition that
        is not published is an error, since a load on top of it would lose all older rows.
        """
        if value is None:
            return self.spark.createDataFrame([], self.schema)
        if not exists(self.spark, f"{self._ppath(value)}/{MARKER}"):
            raise LookupError(f"{self._ppath(value)} is not published")
        return self.spark.read.schema(self.schema).parquet(self._ppath(value))

    def write(self, df: DataFrame, value, checks: Iterable[Check] = (), unique: list[str] | None = None,
              domains: dict[str, list[str]] | None = None, note: str = "") -> DataFrame:
        """Write ``df`` as partition ``value``, check it, publish it with ``note`` and return it.

        ``domains`` and filled keys are asserted inside the write job (see ``guarded``);
        unique keys and ``checks`` afterwards on the written files, so they see exactly what
        readers will see. The returned DataFrame reads the files and carries no lineage.
        """
        target = self._ppath(value)
        remove_marker(self.spark, f"{target}/{MARKER}")
        out = guarded(df.select([f.name for f in self.schema.fields]), unique, domains)
        out.write.mode("overwrite").partitionBy(*self.inner).parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target)
        check_unique(written, unique)
        for check in checks:
            check(written)
        write_marker(self.spark, f"{target}/{MARKER}", note)
        return written

    def write_many(self, df: DataFrame, values: list, checks: Iterable[Check] = (), unique: list[str] | None = None,
                   domains: dict[str, list[str]] | None = None) -> DataFrame:
        """Write the rows of several partitions in one job; ``df`` carries ``column``.

        Used by backfills that compute many periods in one pass. Rows are gathered by
        period before the write, which keeps the number of files low; adaptive execution
        splits large periods by their size in bytes over several tasks. Then every
        partition is published.
        """
        for v in values:
            remove_marker(self.spark, f"{self._ppath(v)}/{MARKER}")
        cols = [f.name for f in self.schema.fields] + [self.column]
        out = guarded(df.filter(F.col(self.column).isin(values)).select(cols), unique, domains)
        out = out.hint("rebalance", F.col(self.column))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.column).parquet(self.path))
        written = self.read_unpublished(values)
        check_unique(written, unique)
        for check in checks:
            check(written)
        for v in values:
            write_marker(self.spark, f"{self._ppath(v)}/{MARKER}")
        return self.read(values)

    def read_unpublished(self, values: list) -> DataFrame:
        paths = [self._ppath(v) for v in values if exists(self.spark, self._ppath(v))]
        if not paths:
            return self.spark.createDataFrame([], self.full_schema())
        return self.spark.read.schema(self.full_schema()).option("basePath", self.path).parquet(*paths)


def versioned(spark: SparkSession, path: str, schema: T.StructType) -> PartitionedTable:
    """A table whose every state is a numbered version ``v=N``; the latest one is current."""
    return PartitionedTable(spark, path, schema, "v", T.LongType())


@dataclass(frozen=True)
class EditedTable:
    """A Parquet table split by one column, each partition of which has numbered editions.

    A job that changes some partitions reads their present editions while it writes the
    next ones; all other partitions stay as they are:

        {root}/actors/current_year=2010/v=1/part-*.parquet    as first published
        {root}/actors/current_year=2010/v=2/part-*.parquet    after late facts

    The highest edition with a marker counts. A partition that ends up without rows has an
    edition that consists of its marker alone.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    column: str
    column_type: T.DataType

    def editions(self) -> dict[str, int]:
        """The present edition of every partition, by the value in its folder's name."""
        fs, p = _fs(self.spark, f"{self.path}/{self.column}=*/v=*/{MARKER}")
        found: dict[str, int] = {}
        for status in fs.globStatus(p) or []:
            edition = status.getPath().getParent()
            value = edition.getParent().getName().split("=", 1)[1]
            found[value] = max(found.get(value, 0), int(edition.getName().split("=", 1)[1]))
        return found

    def _next_edition(self) -> int:
        """A number above all editions, also above those that were written but never published."""
        fs, p = _fs(self.spark, f"{self.path}/{self.column}=*/v=*")
        return 1 + max((int(status.getPath().getName().split("=", 1)[1]) for status in fs.globStatus(p) or []), default=0)

    def _read_editions(self, editions: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.path}/{self.column}={value}/v={edition}" for value, edition in editions]
        schema = T.StructType([*self.schema.fields, T.StructField(self.column, self.column_type)])
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("v", T.LongType())])
        return self.spark.read.schema(stored).option("basePath", self.path).parquet(*paths).drop("v")

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Rows of the given partitions (all by default) in their present editions, in one scan."""
        chosen = None if values is None else {str(v) for v in values}
        return self._read_editions((value, edition) for value, edition in sorted(self.editions().items()) if chosen is None or value in chosen)

    def write(self, df: DataFrame, values: Iterable, unique: list[str] | None = None, domains: dict[str, list[str]] | None = None, note: str = "") -> None:
        """Write and publish the next edition of the partitions ``values`` in one job.

        ``df`` holds all their rows and may be built on their present editions. A value
        without rows becomes an empty partition.
        """
        values = [str(v) for v in values]
        edition = self._next_edition()
        out = guarded(df.select(*self.schema.fieldNames(), self.column), unique, domains).withColumn("v", F.lit(edition))
        if len(values) > FEW:
            # Gathered by partition, rows of many partitions do not leave every task with a file for each.
            out = out.hint("rebalance", F.col(self.column))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.column, "v").parquet(self.path)
        if unique:
            check_unique(self._read_editions((value, edition) for value in values if exists(self.spark, f"{self.path}/{self.column}={value}/v={edition}")), unique)
        for value in values:
            write_marker(self.spark, f"{self.path}/{self.column}={value}/v={edition}/{MARKER}", note)
