"""Late and deleted facts that reach every table built from them. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimfold.plans import actors, web
from dimfold.plans.web_warehouse import WebWarehouse
from test_cases import ACTOR_ROWS, WEB_ROWS, events, films, runs_of


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_corrected_year_changes_the_history_from_that_year_on(spark, tmp_path):
    old, path = films(spark, ACTOR_ROWS), str(tmp_path / "store")
    actors.yearly_load(spark, old, path, 2019, 2021)
    corrected = old.withColumn("rating", actors.F.when(old.actorid == "a6", actors.F.lit(9.5)).otherwise(old.rating).cast("decimal(3,1)"))
    actors.cumulative_load_year(corrected, actors.actors_table(spark, path), 2019, first=2019)
    assert actors.history_table(spark, path).published() == []
    history = runs_of(actors.yearly_load(spark, corrected, path, 2019, 2021))
    assert history == runs_of(actors.yearly_load(spark, corrected, str(tmp_path / "fresh"), 2019, 2021))
    assert ("a6", "star", True, 2019, 2019) in history


def test_late_year_is_restated(spark, tmp_path):
    every = films(spark, ACTOR_ROWS)
    kept = actors.ActorDimension(spark, str(tmp_path / "late"))
    kept.build(every.filter("year <> 2020"), 2019, 2021)
    before = kept.actors.editions()
    changes = kept.restate(every, 2020, 2019, 2021)
    found = {(r.actorid, r.current_year): (r.old_quality_class, r.new_quality_class, r.old_is_active, r.new_is_active, r.films_added) for r in changes.collect()}
    assert found == {("a1", 2020): ("star", "good", False, True, 1), ("a1", 2021): ("good", "good", True, True, 1),
                     ("a3", 2020): (None, "good", None, True, 1), ("a3", 2021): ("star", "star", True, True, 1),
                     ("a5", 2020): (None, "average", False, True, 1), ("a5", 2021): (None, "average", True, True, 1)}
    fresh = actors.ActorDimension(spark, str(tmp_path / "fresh"))
    fresh.build(every, 2019, 2021)
    assert rows(kept.actors.read()) == rows(fresh.actors.read()) and rows(kept.history.read()) == rows(fresh.history.read())
    after = kept.actors.editions()
    assert after["2019"] == before["2019"] and after["2020"] > before["2020"]
    # A second restatement finds and writes nothing.
    editions = (after, kept.history.editions())
    assert kept.restate(every, 2020, 2019, 2021).isEmpty()
    assert editions == (kept.actors.editions(), kept.history.editions())
    # One that stopped before the history was written finishes it.
    stale = actors.ActorDimension(spark, str(tmp_path / "stale"))
    stale.build(every.filter("year <> 2020"), 2019, 2021)
    kept.history.write(stale.history.read(), [2021])
    kept.restate(every, 2020, 2019, 2021)
    assert rows(kept.history.read()) == rows(fresh.history.read())


def test_host_that_leaves_a_corrected_day_has_no_hits_there(spark, tmp_path):
    day, both = dt.date(2023, 1, 3), [(1, 10, "Chrome", "a", "2023-01-03 08:00:00"), (2, 10, "Chrome", "b", "2023-01-03 09:00:00"), (2, 10, "Chrome", "b", "2023-01-04 09:00:00"), (2, 10, "Chrome", "c", "2023-01-03 09:00:00")]
    store = web.ReducedStore(spark, str(tmp_path))
    for when in (day, dt.date(2023, 1, 4)):
        store.load_day(events(spark, both), when)
    store.load_day(events(spark, both[:1]), day)
    assert rows(store.read()) == rows(web.reduced(events(spark, [both[0], both[2]])))


def tables(warehouse):
    return [rows(t) for t in (warehouse.devices.read_one(warehouse.devices.latest()), warehouse.hosts.read_one(warehouse.hosts.latest()), warehouse.reduced.read())]


def one_pass(ev):
    return [rows(web.with_datelist_int(web.device_maps(ev))), rows(web.host_lists(ev)), rows(web.reduced(ev))]


def test_stopped_warehouse_job_resumes_and_batches_load_twice(spark, tmp_path, monkeypatch):
    # Late hits: the days of arrival mix the days of the hits.
    ev = events(spark, WEB_ROWS * 2).withColumn("received_at", F.expr("timestamp_ntz '2023-03-01' + make_interval(0, 0, 0, int(substring(url, 3)) % 4)"))
    warehouse, load, days = WebWarehouse(spark, str(tmp_path)), WebWarehouse.load, []

    def stopping(self, hits, batch, *more):
        if len(days) == 2:
            raise KeyboardInterrupt
        days.append(batch)
        load(self, hits, batch, *more)
    monkeypatch.setattr(WebWarehouse, "load", stopping)
    with pytest.raises(KeyboardInterrupt):
        warehouse.load_arrivals(ev)
    monkeypatch.setattr(WebWarehouse, "load", lambda self, hits, batch, *more: (days.append(batch), load(self, hits, batch, *more)))
    warehouse.load_arrivals(ev)
    assert days == [dt.date(2023, 3, d) for d in (1, 2, 3, 4)]
    assert tables(warehouse) == one_pass(ev)
    warehouse.load_arrivals(ev, again=[dt.date(2023, 3, 2)])
    assert days[4:] == [dt.date(2023, 3, 2)]
    assert tables(warehouse) == one_pass(ev)


def test_visitors_are_told_apart_once_for_all_batches(spark, tmp_path, monkeypatch):
    ev = events(spark, WEB_ROWS * 2).withColumn("received_at", F.expr("timestamp_ntz '2023-03-01' + make_interval(0, 0, 0, int(substring(url, 3)) % 3)"))
    warehouse, write, read = WebWarehouse(spark, str(tmp_path)), WebWarehouse._write_months, []
    monkeypatch.setattr(WebWarehouse, "_write_months", lambda self, rows, months: (read.extend(rows.inputFiles()), write(self, rows, months)))
    # The middle batch comes first, so later ones bring visitors that it already has.
    warehouse.load_arrivals(ev.filter("received_at = timestamp_ntz '2023-03-02'"))
    warehouse.load_arrivals(ev)
    assert tables(warehouse) == one_pass(ev)
    assert read and not any("host_user_hits" in file for file in read)


def test_removed_devices_leave_every_table(spark, tmp_path):
    ev = events(spark, WEB_ROWS + [(7, 70, "Bot", "only", "2023-01-05 08:00:00"), (1, 70, "Bot", "a", "2023-01-01 08:00:00"), (7, 70, "Bot", "a", "2023-02-05 08:00:00")])
    warehouse, crawlers = WebWarehouse(spark, str(tmp_path)), spark.createDataFrame([(70,), (71,)], "device_id long")
    warehouse.build(ev)
    lost = {(str(r.month), r.host): tuple(r[2:]) for r in warehouse.remove_devices(crawlers).collect()}
    assert lost["2023-01-01", "only"] == (1, 0, 1, 0) and lost["2023-01-01", "a"] == (5, 4, 3, 3) and lost["2023-02-01", "a"] == (2, 1, 2, 1)
    assert tables(warehouse) == one_pass(ev.filter("device_id <> 70"))
    versions = (warehouse.events.latest(), warehouse.hosts.latest(), warehouse.devices.latest(), warehouse.reduced.editions())
    again = warehouse.remove_devices(crawlers).collect()
    assert all(r.hits_before == r.hits_after for r in again)
    assert versions == (warehouse.events.latest(), warehouse.hosts.latest(), warehouse.devices.latest(), warehouse.reduced.editions())


def test_stored_default_fills_rows_that_lack_the_column(spark, tmp_path):
    path = str(tmp_path)
    web.device_store(spark, path, web.DEVICE_MAPS).write(web.device_maps(events(spark, WEB_ROWS)), 1)
    assert {tuple(r.datelist_int) for r in web.device_store(spark, path).read_one(1).collect()} == {()}
    WebWarehouse(spark, f"{path}/new").create()
    created = spark.read.parquet(f"{path}/new/user_devices_cumulated/v=1")
    assert created.schema["datelist_int"].metadata["CURRENT_DEFAULT"]
