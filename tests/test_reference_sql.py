"""Every query that has reference SQL returns the same rows as DuckDB on the same tables.

Queries are discovered from the plan modules: a constant ``NAME_SQL`` in ``<plan>_sql``
belongs to the function ``name`` in ``<plan>``. The day-by-day loads run dozens of
sequential loads, so they are checked on the smallest tables; the rest run on the
sf0.01 tables and on the odd tables (NULLs, repeated rows and repeated keys).
"""

import importlib

import pytest

from compare import duck_rows, spark_rows
from conftest import data_dir
from dimfold.plans import web_warehouse

PLANS = {"actors": "actors_sql", "web": "web_sql", "matches": "matches_sql", "games": "games", "web_warehouse": "web_warehouse", "web_users": "web_users", "players": "players",
         "web_archive": "web_archive", "references": "references", "costars": "costars"}
SEQUENTIAL = {"actor_dimension_yearly_load", "hosts_cumulated_daily_load", "host_activity_reduced_daily_load",
              "host_activity_reduced_additive", "user_devices_cumulated_load", "player_career_daily_load", "web_events_archive_job"}
# Loads a batch per day of arrival; tested on a few days below.
BY_ARRIVAL = "web_warehouse_daily_job"


def discovered():
    out = []
    for plan, sql_mod in PLANS.items():
        p = importlib.import_module(f"dimfold.plans.{plan}")
        q = importlib.import_module(f"dimfold.plans.{sql_mod}")
        for const in dir(q):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(p, name) and name != BY_ARRIVAL:
                    out.append((plan, name, getattr(q, const)))
    return sorted(out)


CASES = discovered()


def test_every_plan_function_is_covered():
    assert len(CASES) >= 60


@pytest.mark.parametrize("plan,name,sql", [c for c in CASES if c[1] not in SEQUENTIAL], ids=lambda v: str(v)[:40])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, plan, name, sql, sf):
    root = data_dir(sf)
    df = getattr(importlib.import_module(f"dimfold.plans.{plan}"), name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(sql, root, df.columns)
    assert got == want


@pytest.mark.parametrize("plan,name,sql", [c for c in CASES if c[1] in SEQUENTIAL], ids=lambda v: str(v)[:40])
def test_sequential_load_matches_reference_sql(spark, plan, name, sql):
    root = data_dir("sf0.001")
    df = getattr(importlib.import_module(f"dimfold.plans.{plan}"), name)(spark, root)
    assert spark_rows(df) == duck_rows(sql, root, df.columns)


def test_arrivals_of_a_few_days_match_reference_sql(spark, tmp_path):
    few = spark.read.parquet(f"{data_dir('sf0.01')}/web_events.parquet").filter("received_at >= '2022-12-31' AND received_at < '2023-01-04'")
    few.toPandas().to_parquet(f"{tmp_path}/web_events.parquet")
    few.coalesce(1).write.parquet(f"{tmp_path}/spark/web_events.parquet")
    got = web_warehouse.web_warehouse_daily_job(spark, f"{tmp_path}/spark")
    assert spark_rows(got) == duck_rows(web_warehouse.WEB_WAREHOUSE_DAILY_JOB_SQL, str(tmp_path), got.columns)
