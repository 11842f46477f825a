"""CSV exports read with their header and a declared schema.

The header must list exactly the expected columns in order; a file whose header
differs is rejected before any data is read. Types come from the declared schema,
never from inference, so 64-bit ids keep their exact values and a run does not pay
for type inference. Quoted fields may hold commas, quotes and newlines. Where no field holds
a newline, large files are split over many tasks.
"""

from __future__ import annotations

import csv as pycsv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty string while reading, which an unquoted empty field (NULL) is not.
QUOTED_EMPTY = "\u0001"
OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "nullValue": "", "emptyValue": QUOTED_EMPTY, "mode": "FAILFAST",
    # Check the header of every file.
    "enforceSchema": "false", "columnPruning": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class HeaderError(ValueError):
    pass


def header_fields(spark: SparkSession, path: str) -> list[str]:
    """Fields of the first line of the CSV file(s) at ``path``."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise HeaderError(f"{path} is empty")
    return next(pycsv.reader([first[0][0]]))


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field at ``path`` spans lines: its first line then has an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV at ``path`` whose header must equal ``schema``'s column names."""
    found = header_fields(spark, path)
    if found != schema.fieldNames():
        raise HeaderError(f"{path}: header {found} differs from {schema.fieldNames()}")
    # Only a file whose records are its lines can be cut anywhere.
    reader = spark.read.schema(schema).option("multiLine", holds_line_breaks(spark, path))
    for k, v in OPTIONS.items():
        reader = reader.option(k, v)
    rows = reader.csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in texts})


def parsed_rows(df: DataFrame) -> Column:
    """Count of rows that needs every column, so that a value of the wrong type is found."""
    value = F.xxhash64(*df.columns)
    return F.count_if(value >= 0) + F.count_if(value < 0)


def ingest_report(spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per table: data rows read and header columns, after checking each header."""
    parts = []
    for name, path in paths.items():
        df = read_checked(spark, path, schemas[name])
        parts.append(df.agg(parsed_rows(df).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
