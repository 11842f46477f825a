"""Intermediate tables, written to shared storage so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimfold.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared working folder and read it back.

    This cuts the lineage: what follows starts from the written files, not from the
    inputs. Each call takes a new folder.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
