"""Session helpers: working storage and scoped configuration."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write between steps.

    It is the folder named by ``spark.checkpoint.dir``, set when the session is built. On a
    cluster it must be visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share; set it when building the session")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the working root."""
    return f"{work_root(spark)}/dimfold/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block and restore them after.

    Plans are lazy: settings that shape physical planning must still hold when the
    action runs, so wrap the action (or a write) rather than the plan building.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
