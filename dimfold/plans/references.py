"""Rows that name something no table knows, set aside before tables are joined.

Each referring table is written once, split into the rows whose references all hold and a
quarantine of the others:

    {root}/match_details/quarantined=false/part-*.parquet
    {root}/match_details/quarantined=true/part-*.parquet

A quarantined row says in ``broken_references`` which of its references are broken.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.session import run_folder
from dimfold.sources.tables import read_input


class Reference(NamedTuple):
    """Columns ``keys`` of a table that must name a row of table ``to``, under the same column names."""

    name: str
    keys: tuple[str, ...]
    to: str


REFERENCES = {
    "match_records": [Reference("match_map", ("mapid",), "maps")],
    "match_details": [Reference("detail_match", ("match_id",), "match_records")],
    "medals_matches_players": [Reference("award_match", ("match_id",), "match_records"), Reference("award_medal", ("medal_id",), "medals"),
                               Reference("award_player", ("match_id", "player_gamertag"), "match_details")],
    "web_events": [Reference("hit_device", ("device_id",), "devices")],
}


def _null(reference: Reference) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in reference.keys])


def split_by_references(rows: DataFrame, references: list[Reference], tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write ``rows`` below ``path`` as kept and quarantined ones; all of them as written.

    A key with a NULL refers to nothing and is not broken.
    """
    columns, broken = rows.columns, []
    for i, reference in enumerate(references):
        known = tables[reference.to].select(*[F.col(k).alias(f"__{i}_{k}") for k in reference.keys]).distinct().withColumn(f"__found_{i}", F.lit(True))
        same = [F.col(k) == F.col(f"__{i}_{k}") for k in reference.keys]
        rows = rows.join(known, same, "left")
        broken.append(F.when(F.col(f"__found_{i}").isNull() & ~_null(reference), F.lit(reference.name)))
    checked = rows.select(*columns, F.array_compact(F.array(*broken)).alias("broken_references")).withColumn("quarantined", F.size("broken_references") > 0)
    checked.write.partitionBy("quarantined").parquet(path)
    return rows.sparkSession.read.schema(checked.schema).parquet(path)


def reference_losses(written: DataFrame, references: list[Reference]) -> DataFrame:
    """Rows checked, NULL keys, broken rows and distinct broken keys of each reference."""
    def report(rows: DataFrame, **counts) -> DataFrame:
        """One row per reference out of one pass over ``rows``."""
        one = rows.agg(*[count(r).alias(f"{name}_{r.name}") for r in references for name, count in counts.items()])
        return one.select(F.inline(F.array(*[F.struct(F.lit(r.name).alias("reference"), *[F.col(f"{name}_{r.name}").alias(name) for name in counts]) for r in references])))

    def is_broken(r: Reference) -> Column:
        return F.array_contains("broken_references", r.name)
    every = report(written, rows_checked=lambda r: F.count(F.lit(1)), null_rows=lambda r: F.count_if(_null(r)))
    lost = report(written.filter("quarantined"), broken_rows=lambda r: F.count_if(is_broken(r)),
                  broken_keys=lambda r: F.count_distinct(F.when(is_broken(r), F.struct(*r.keys))))
    return every.join(lost, "reference")


def broken_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Split every referring table into kept and quarantined rows; what each reference loses."""
    folder = run_folder(spark, "broken_references_job")
    tables = {name: read_input(spark, root, name) for name in {*REFERENCES, *(r.to for rs in REFERENCES.values() for r in rs)}}
    losses = [reference_losses(split_by_references(tables[name], references, tables, f"{folder}/{name}"), references) for name, references in REFERENCES.items()]
    return reduce(DataFrame.unionByName, losses)


BROKEN_REFERENCES_JOB_SQL = "\nUNION ALL ".join(f"""
SELECT '{r.name}' AS reference, count(*) AS rows_checked, count(*) FILTER (k IS NULL) AS null_rows,
       count(*) FILTER (k NOT IN (SELECT {key} FROM {r.to})) AS broken_rows, count(DISTINCT k) FILTER (k NOT IN (SELECT {key} FROM {r.to})) AS broken_keys
FROM (SELECT {key} AS k FROM {name})""" for name, references in REFERENCES.items() for r in references
    for key in [r.keys[0] if len(r.keys) == 1 else f"concat_ws('|', {', '.join(r.keys)})"])
