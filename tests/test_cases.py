"""Hand-written cases: band edges, NULL ratings, returns, month ends, bit encodings, and
the fan-out join against the natural grain. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimfold.operators import cumulative, scd
from dimfold.plans import actors, matches, web
from dimfold.sources.tables import INPUT_SCHEMAS


def films(spark, rows):
    data = [(a, a, f"film_{i}", y, 100, None if r is None else Decimal(str(r)), f"f{i:03d}")
            for i, (a, y, r) in enumerate(rows)]
    return spark.createDataFrame(data, INPUT_SCHEMAS["actor_films"])


ACTOR_ROWS = [
    ("a1", 2019, 8.0), ("a1", 2019, 8.2), ("a1", 2020, 8.0), ("a1", 2021, 7.5),
    ("a2", 2019, 7.0), ("a2", 2021, 6.0),
    ("a3", 2020, 7.5), ("a3", 2021, 9.0),
    ("a4", 2021, 6.1),
    ("a5", 2019, None), ("a5", 2020, 6.5), ("a5", 2021, None),
    ("a6", 2019, 5.0),
]


def runs_of(df):
    return sorted(((r.actorid, r.quality_class, r.is_active, r.start_date, r.end_date) for r in df.collect()), key=repr)


def test_actor_snapshots_and_runs(spark):
    f = films(spark, ACTOR_ROWS)
    snaps = cumulative.cumulative_backfill(f, 2019, 2021)
    assert snaps.count() == 15
    sizes = {r.actorid: len(r.films) for r in snaps.filter("current_year = 2021").collect()}
    assert sizes == {"a1": 4, "a2": 2, "a3": 2, "a4": 1, "a5": 3, "a6": 1}
    runs = runs_of(scd.scd2_backfill(snaps, 2021))
    assert runs == sorted([
        ("a1", "star", True, 2019, 2019), ("a1", "good", True, 2020, 2021),
        ("a2", "average", True, 2019, 2019), ("a2", "average", False, 2020, 2020), ("a2", "bad", True, 2021, 2021),
        ("a3", "good", True, 2020, 2020), ("a3", "star", True, 2021, 2021),
        ("a4", "average", True, 2021, 2021),
        ("a5", None, True, 2019, 2019), ("a5", "average", True, 2020, 2021),
        ("a6", "bad", True, 2019, 2019), ("a6", "bad", False, 2020, 2021),
    ], key=repr)


def test_step_and_incremental_equal_backfill(spark):
    f = films(spark, ACTOR_ROWS)
    snaps = cumulative.cumulative_backfill(f, 2019, 2021)
    prev = cumulative.cumulative_backfill(f, 2019, 2020).filter("current_year = 2020").drop("current_year")
    step = cumulative.cumulative_step(prev, f, 2021)
    assert sorted(map(tuple, step.collect()), key=repr) == sorted(map(tuple, snaps.filter("current_year = 2021").collect()), key=repr)
    hist20 = scd.scd2_backfill(snaps, 2020)
    inc = scd.scd2_incremental(hist20, snaps, 2021)
    assert runs_of(inc) == runs_of(scd.scd2_backfill(snaps, 2021))
    kinds = {(r.actorid, r.record_type) for r in scd.scd2_classify(hist20, snaps, 2021).collect()}
    assert ("a3", "changed") in kinds and ("a4", "new") in kinds and ("a1", "unchanged") in kinds


def test_step_copies_idle_entities_without_a_shuffle(spark, tmp_path):
    f = films(spark, ACTOR_ROWS)
    for name, df in {"facts": f, "prev": actors.snapshots(f, 2019, 2020).filter("current_year = 2020")}.items():
        df.write.parquet(str(tmp_path / name))
    step = cumulative.cumulative_step(spark.read.parquet(str(tmp_path / "prev")), spark.read.parquet(str(tmp_path / "facts")), 2021)
    joins = [line for line in step._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]


def test_yearly_job_resumes_and_reruns(spark, tmp_path):
    f = films(spark, ACTOR_ROWS)
    path = str(tmp_path / "store")
    actors.yearly_load(spark, f, path, 2019, 2020)
    table = actors.actors_table(spark, path)
    assert table.published() == [2019, 2020]
    hist = actors.yearly_load(spark, f, path, 2019, 2021)
    assert table.published() == [2019, 2020, 2021]
    assert runs_of(hist) == runs_of(scd.scd2_backfill(cumulative.cumulative_backfill(f, 2019, 2021), 2021))
    again = actors.cumulative_load_year(f, table, 2021)
    assert again.count() == 6


def events(spark, rows):
    data = [(f"/p{i}", None, u, d, b, h, None if t is None else dt.datetime.fromisoformat(t),
             dt.datetime(2023, 3, 1)) for i, (u, d, b, h, t) in enumerate(rows)]
    return spark.createDataFrame(data, INPUT_SCHEMAS["web_events"])


WEB_ROWS = [
    (1, 10, "Chrome", "a", "2023-01-01 00:00:00"), (1, 10, "Chrome", "a", "2023-01-01 23:59:59"),
    (1, 10, "Chrome", None, "2023-01-02 10:00:00"), (1, 10, "Firefox", "a", "2023-01-03 12:00:00"),
    (2, 20, "Chrome", "a", "2023-01-03 08:00:00"), (None, 30, "Chrome", "a", "2023-01-03 09:00:00"),
    (2, 20, None, "b", "2023-01-31 23:59:59"), (1, 10, "Chrome", "a", "2023-02-28 10:00:00"),
    (1, 10, "Chrome", "a", None),
]


def test_device_lists_and_bitmask(spark):
    from dimfold.functions.dates import datelist_bitmask, datelist_int
    lists = web.device_lists(events(spark, WEB_ROWS))
    got = {(r.user_id, r.device_id, r.browser_type): (r.ints, r.bits) for r in lists.select(
        "*", datelist_int(F.col("dates")).alias("ints"), datelist_bitmask(F.col("dates"), "2023-01-31").alias("bits")).collect()}
    assert got == {(1, 10, "Chrome"): ([20230101, 20230102], 1610612736),
                   (1, 10, "Firefox"): ([20230103], 268435456),
                   (2, 20, "Chrome"): ([20230103], 268435456)}


def test_host_lists_and_reduced_month_ends(spark):
    ev = events(spark, WEB_ROWS)
    hosts = {r.host: [d.isoformat() for d in r.host_activity_datelist] for r in web.host_lists(ev).collect()}
    assert hosts == {"a": ["2023-01-01", "2023-01-03", "2023-02-28"], "b": ["2023-01-31"]}
    red = {(r.month.isoformat(), r.host): (r.hit_array, r.unique_visitors_array) for r in web.reduced(ev).collect()}

    def arr(n, **slots):
        return [slots.get(f"d{i}", 0) for i in range(1, n + 1)]
    assert red[("2023-01-01", "a")] == (arr(31, d1=2, d3=2), arr(31, d1=1, d3=2))
    assert red[("2023-01-01", "b")] == (arr(31, d31=1), arr(31, d31=1))
    assert red[("2023-02-01", "a")] == (arr(28, d28=1), arr(28, d28=1))
    padded = {r.host: r.hit_array for r in web.reduced(ev, pad_to_31=True).filter("month = '2023-02-01'").collect()}
    assert padded["a"][27:] == [1, None, None, None]


def test_daily_reduced_load_is_rerunnable(spark, tmp_path):
    ev = events(spark, WEB_ROWS)
    store = web.ReducedStore(spark, str(tmp_path / "r"))
    for d in [dt.date(2023, 1, 1), dt.date(2023, 1, 3), dt.date(2023, 1, 3), dt.date(2023, 1, 31), dt.date(2023, 2, 28)]:
        store.load_day(ev, d)
    got = sorted((r.month, r.host, tuple(r.hit_array), tuple(r.unique_visitors_array)) for r in store.read().collect())
    want = sorted((r.month, r.host, tuple(r.hit_array), tuple(r.unique_visitors_array)) for r in web.reduced(ev).collect())
    assert got == want


def write_tables(spark, root, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture
def arena(spark, tmp_path):
    root = str(tmp_path / "arena")

    def d(m, p, k):
        return (m, p, 1, 1, k, 0, 0.0, 0, 0, 0, 0, 1)
    write_tables(spark, root, {
        "match_records": [("m1", "1", True, "p1", "slayer", True, None, "PT1M"),
                          ("m2", "2", True, "p2", "slayer", True, None, "PT1M"),
                          ("m3", "2", True, "p2", "slayer", True, None, "PT1M")],
        "match_details": [d("m1", "A", 10), d("m1", "B", 2), d("m1", "C", 0), d("m2", "A", 4), d("m3", "B", 6)],
        "medals_matches_players": [("m1", "A", 2, 1), ("m1", "B", 2, 1), ("m2", "A", 1, 1)],
        "medals": [(1, "c", "Killing Spree", None, None, 1), (2, "c", "Headshot", None, None, 1)],
        "maps": [("1", "Alpha", None), ("2", "Beta", None)],
    })
    return root


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_plain_and_fanout_leaderboards(spark, arena):
    assert as_dict(matches.avg_kills_per_player(spark, arena), "player_gamertag", "avg_kills") == {"A": 7.0, "B": 4.0, "C": 0.0}
    assert as_dict(matches.avg_kills_per_player_fanout(spark, arena), "player_gamertag", "avg_kills") == {"A": 4.0, "B": 4.0}
    assert as_dict(matches.most_played_playlist(spark, arena), "playlist_id", "times_played") == {"p2": 2, "p1": 1}
    assert as_dict(matches.most_played_playlist_fanout(spark, arena), "playlist_id", "times_played") == {"p1": 6, "p2": 1}
    assert as_dict(matches.most_played_map(spark, arena), "mapid", "times_played") == {"2": 2, "1": 1}
    assert as_dict(matches.most_played_map_fanout(spark, arena), "mapid", "times_played") == {"1": 6, "2": 1}
    assert as_dict(matches.killing_spree_by_map(spark, arena), "map_name", "killing_sprees") == {"Beta": 1}
    assert as_dict(matches.killing_spree_by_map_fanout(spark, arena), "map_name", "killing_spree_count") == {"Alpha": 6, "Beta": 1}
    assert matches.match_fact_join_fanout(spark, arena).count() == 7
    job = {r.question: (r.winner, r.value) for r in matches.match_analytics_job(spark, arena).collect()}
    assert job == {"top_player_avg_kills": ("A", 7.0), "top_playlist": ("p2", 2.0), "top_map": ("2", 2.0),
                   "top_killing_spree_map": ("Beta", 1.0)}
