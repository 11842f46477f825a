"""Store semantics (publish, guard, resume) and physical plan properties."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from dimfold.operators import cumulative, joins, merge
from dimfold.operators.checks import ConstraintError
from dimfold.plans import actors, games, matches, web
from dimfold.session import conf
from dimfold.sources.store import EditedTable, PartitionedTable, guarded, versioned

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("c", T.StringType())])


def test_guard_failure_publishes_nothing(spark, tmp_path):
    t = versioned(spark, str(tmp_path / "t"), SCHEMA)
    t.write(spark.createDataFrame([("a", "x")], SCHEMA), 1, unique=["k"], domains={"c": ["x"]})
    with pytest.raises(Exception):
        t.write(spark.createDataFrame([("a", "x"), ("a", "x")], SCHEMA), 2, unique=["k"])
    with pytest.raises(Exception):
        t.write(spark.createDataFrame([("b", "zzz")], SCHEMA), 3, domains={"c": ["x"]})
    assert t.published() == [1]
    assert t.read_one(t.latest()).count() == 1


def test_unique_keys_are_checked_without_moving_whole_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x"), ("b", "x")], SCHEMA)
    assert "Window" not in plan_text(guarded(rows, ["k"])) and "Exchange" not in plan_text(guarded(rows, ["k"]))
    table = EditedTable(spark, str(tmp_path / "e"), SCHEMA, "year", T.IntegerType())
    table.write(rows.withColumn("year", F.lit(2020)), [2020], unique=["k", "year"])
    with pytest.raises(ConstraintError):
        table.write(rows.union(rows).withColumn("year", F.lit(2021)), [2020, 2021], unique=["k", "year"])
    with pytest.raises(Exception):
        table.write(spark.createDataFrame([(None, "x", 2020)], "k string, c string, year int"), [2020], unique=["k", "year"])
    assert table.read().count() == 2
    # Rows that were written but failed the check do not come back with the next edition.
    table.write(rows.withColumn("year", F.lit(2020)), [2020, 2021], unique=["k", "year"])
    assert sorted(map(tuple, table.read().collect())) == [("a", "x", 2020), ("b", "x", 2020)]


def test_tasks_that_build_snapshots_follow_from_the_facts(spark, monkeypatch):
    films = spark.createDataFrame([(f"n{i}", f"a{i}", "f", 2000, 1, None, f"f{i}") for i in range(90)], actors.INPUT_SCHEMAS["actor_films"])
    monkeypatch.setattr(cumulative, "TASK_FACTS", 3)
    snapshots = actors.snapshots(films, 2000, 2001)
    assert snapshots.rdd.getNumPartitions() == 30 and snapshots.count() == 180


def test_upsert_and_delete_by_key(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    batch = spark.createDataFrame([(2, "new"), (3, "d")], "k int, v string")
    assert {tuple(r) for r in merge.upsert(stored, batch, ["k"]).collect()} == {(1, "a"), (2, "new"), (3, "d"), (None, "c")}
    assert {tuple(r) for r in merge.delete_where_in(stored, batch, ["k"]).collect()} == {(1, "a"), (None, "c")}
    with pytest.raises(ConstraintError):
        merge.upsert(stored, batch.union(batch), ["k"], check_batch_keys=True)


def test_rewrite_replaces_partition(spark, tmp_path):
    t = PartitionedTable(spark, str(tmp_path / "p"), SCHEMA, "year")
    t.write(spark.createDataFrame([("a", "x"), ("b", "x")], SCHEMA), 2020)
    t.write(spark.createDataFrame([("a", "y")], SCHEMA), 2020)
    assert [tuple(r) for r in t.read().collect()] == [("a", "y", 2020)]


def test_daily_loads_resume_at_first_missing_day(spark, tmp_path):
    t = versioned(spark, str(tmp_path / "h"), SCHEMA)
    days = web.days("2023-01-01", "2023-01-04")
    calls = []

    def load(d):
        calls.append(d)
        t.write(spark.createDataFrame([(str(d), "x")], SCHEMA), t.next(), note=d.isoformat())
    web.daily_loads(t, days[:2], load)
    web.daily_loads(t, days, load)
    assert calls == days


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_fanout_join_has_no_exchange(spark):
    df = matches.match_fact_join_fanout(spark, data_dir("sf0.001"))
    with conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        text = plan_text(df)
    assert "SortMergeJoin" in text and "Exchange" not in text


def test_matchups_bring_the_lines_of_a_game_together_once(spark, tmp_path):
    # Player 1 has lines for three teams in game 7.
    lines = [(1, 7, 10, 1, 5), (2, 7, 20, 1, 3), (3, 7, 30, 1, None), (4, 7, 10, 2, 4), (5, 8, 10, 1, 6), (6, 8, 20, 2, None), (7, 8, 20, 2, 9)]
    given = spark.createDataFrame(lines, "id long, game_id long, team_id long, player_id long, pts int").withColumn("min", F.lit("12:00"))
    given.write.parquet(f"{tmp_path}/game_details.parquet")
    met = games.player_matchups(spark, str(tmp_path))
    assert {tuple(r) for r in met.collect()} == {(1, 2, "teammates", 1, 5, 4), (1, 2, "opponents", 2, 9, 8)}
    dealt = re.findall(r"hashpartitioning\((game_id[^)]*)\)", plan_text(games.player_matchups(spark, str(tmp_path))))
    assert dealt and all("player" not in keys and "team" not in keys for keys in dealt)


def test_lookups_broadcast_checked_dimensions(spark):
    df = matches.medals_maps_by_name(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in plan_text(df)
    assert "BroadcastHashJoin" in plan_text(spark.range(10).join(joins.fixed(spark.range(10)), "id"))
    with pytest.raises(ValueError):
        joins.fixed(spark.range(10), max_bytes=8)


@pytest.mark.parametrize("fn", [actors.actors_scd_backfill, web.host_activity_reduced, web.device_activity_map,
                                matches.playlist_map_summary_fanout, web.top_hosts_by_monthly_hits])
def test_no_python_evaluation_in_plans(spark, fn):
    text = plan_text(fn(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_filters_reach_the_scan(spark):
    df = web.device_datelist(spark, data_dir("sf0.001"))
    with conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(device_id), IsNotNull(browser_type), IsNotNull(event_time)," in text
    assert "GreaterThanOrEqual(event_time" in text


def test_top_hosts_plans_a_group_limit(spark):
    df = web.top_hosts_by_monthly_hits(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def test_partition_sizes_and_sweep_shape(spark):
    root = data_dir("sf0.001")
    sizes = matches.partition_sizes(spark, root).collect()
    summary_rows = matches.playlist_map_summary_fanout(spark, root).count()
    assert [r.partition_id for r in sorted(sizes)] == list(range(16))
    assert sum(r.rows for r in sizes) == summary_rows
    sweep = matches.layout_sweep(spark, root).collect()
    assert len(sweep) == 6 and all(r.rows_written == summary_rows for r in sweep)
    assert all(r.bytes_before > 0 and r.bytes_after > 0 for r in sweep)
    assert any(r.best for r in sweep) and min(r.bytes_after for r in sweep) == min(r.bytes_after for r in sweep if r.best)


def test_approx_visitors_within_bounds(spark):
    root = data_dir("sf0.01")
    exact = {(r.host, r.activity_date): r.visitors for r in web.host_daily_metrics(spark, root).collect()}
    approx = {(r.host, r.activity_date): (r.hits, r.approx_visitors) for r in web.host_daily_visitors_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k][1] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k][1] - v) <= 0.15 * v + 1 for k, v in exact.items())


def test_model_tables_have_declared_schemas(spark, tmp_path):
    from dimfold.sources.tables import MODEL_TABLES, create_model_tables
    create_model_tables(spark, str(tmp_path / "model"), replace=True)
    for name, (schema, parts) in MODEL_TABLES.items():
        got = spark.table(name).schema
        assert sorted(f.name for f in got.fields) == sorted(f.name for f in schema.fields)
        assert spark.table(name).count() == 0


def test_match_completion_against_exact_median(spark):
    import duckdb
    from pyspark.sql import functions as F
    from dimfold.plans.matches import duration_seconds
    # Made-up durations for the parser.
    parsed = spark.createDataFrame([("PT11M16.61S",), ("PT1H2M3S",), ("PT45S",), ("bad",), (None,)], "d string")
    assert [r.s for r in parsed.select(duration_seconds(F.col("d")).alias("s")).collect()] == [676.61, 3723.0, 45.0, None, None]
    root = data_dir("sf0.01")
    got = {r.playlist_id: r for r in matches.match_completion_by_playlist(spark, root).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH m AS (SELECT playlist_id, is_match_over,
                          coalesce(TRY_CAST(regexp_extract(match_duration, '(\\d+)H', 1) AS DOUBLE), 0) * 3600
                        + coalesce(TRY_CAST(regexp_extract(match_duration, '(\\d+)M', 1) AS DOUBLE), 0) * 60
                        + coalesce(TRY_CAST(regexp_extract(match_duration, '(\\d+(?:\\.\\d+)?)S', 1) AS DOUBLE), 0) AS s
                   FROM read_parquet('{root}/match_records.parquet'))
        SELECT playlist_id, count(*), avg(CASE WHEN is_match_over THEN 0 ELSE 1 END),
               quantile_disc(s, 0.5), quantile_disc(s, 0.49), quantile_disc(s, 0.51) FROM m GROUP BY playlist_id
    """).fetchall()
    assert set(got) == {r[0] for r in rows}
    for pid, n, share, mid, lo, hi in rows:
        g = got[pid]
        assert g.matches == n and abs(g.not_over_share - share) < 1e-9
        assert min(lo, mid) <= g.median_duration_seconds <= max(hi, mid)
