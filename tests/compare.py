"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from pyspark.sql import DataFrame

TABLES = ["actor_films", "game_details", "web_events", "devices", "match_records", "match_details",
          "medals_matches_players", "medals", "maps"]


def canon(v, digits: int = 6):
    """A hashable, order-normalised form of a value; maps become sorted entry tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        # Structs compare by field name, as DuckDB returns them as dicts.
        return canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def duck_rows(sql: str, root: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return sorted((tuple(canon(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(df: DataFrame, sql: str, root: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sql, root, df.columns)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
