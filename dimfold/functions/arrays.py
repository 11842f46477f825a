"""NULL-safe array helpers.

Spark's ``concat`` and ``array_union`` return NULL when either side is NULL, so a stored
row without a list would wipe out a batch's values; these helpers coalesce first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def concat_safe(a: Column, b: Column, element: T.DataType) -> Column:
    """``a`` followed by ``b``; a NULL side counts as empty."""
    return F.concat(F.coalesce(a, empty(element)), F.coalesce(b, empty(element)))


def union_sorted(a: Column, b: Column, element: T.DataType) -> Column:
    """Ascending distinct union of two arrays; a NULL side counts as empty."""
    return F.array_sort(F.array_union(F.coalesce(a, empty(element)), F.coalesce(b, empty(element))))


def merge_date_maps(a: Column, b: Column) -> Column:
    """Per-key sorted union of two ``map<string, array<date>>`` values; NULL counts as empty."""
    ea = F.coalesce(a, F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(T.DateType()))))
    eb = F.coalesce(b, F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(T.DateType()))))
    return F.map_zip_with(ea, eb, lambda _k, x, y: union_sorted(x, y, T.DateType()))
