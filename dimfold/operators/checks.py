"""Constraint checks for tables that Parquet cannot enforce.

Parquet accepts any rows, so primary keys, NOT NULL and label domains are queries
that find the violations. Each query runs in one pass with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    pass


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring on more than one row or holding a NULL, NULLs grouping together.

    ``rows`` counts the rows with the key and ``distinct_rows`` the distinct full rows
    among them (NULL equal to NULL), which tells exact copies from conflicting rows.
    """
    others = [c for c in df.columns if c not in keys]
    # A row's identity within its key group: the remaining columns as one struct, so
    # the distinct count treats NULL fields as equal values.
    row = F.struct(*[F.col(c) for c in others]) if others else F.lit(0)
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
            .filter((F.col("rows") > 1) | any_null))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: the table's row count and that column's NULL count, in one scan."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c.lower()}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, nulls)", "__rows AS rows") \
        .select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"))


def domain_profile(df: DataFrame, column: str, labels: list[str]) -> DataFrame:
    """Rows per distinct value of ``column`` and whether it lies in ``labels``."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("in_domain", F.col(column).isin(*labels)))
