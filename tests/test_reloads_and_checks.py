"""Loads out of order and corrected ones, time zones, and the CSV reader's checks.

All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.plans import actors, web
from dimfold.session import conf, work_root
from dimfold.sources.csv import parsed_rows, read_checked
from test_cases import ACTOR_ROWS, WEB_ROWS, events, films, runs_of

DAYS = [dt.date(2023, 1, 31), dt.date(2023, 1, 3), dt.date(2023, 1, 2), dt.date(2023, 1, 1)]


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_days_load_in_any_order(spark, tmp_path):
    january = events(spark, [r for r in WEB_ROWS if r[4] and r[4] < "2023-02"])
    hosts, devices = web.host_store(spark, str(tmp_path)), web.device_store(spark, str(tmp_path))
    reduced = web.ReducedStore(spark, str(tmp_path))
    by_day = {d: january.filter(web.in_days(january["event_time"], d, d)) for d in DAYS}

    def load(d):
        web.upsert_host_lists(hosts, web.host_lists(by_day[d]), hosts.next(), d.isoformat())
        web.load_device_day(web.device_days(january, d, d), devices, d)
        reduced.load_day(january, d)
    web.daily_loads(hosts, DAYS, load)
    assert rows(hosts.read_one(hosts.latest())) == rows(web.host_lists(january))
    assert rows(devices.read_one(devices.latest()).drop("datelist_int")) == rows(web.device_maps(january))
    assert rows(reduced.read()) == rows(web.reduced(january))
    # A corrected earlier day replaces its slot.
    more = january.union(events(spark, [(9, 90, "Chrome", "a", "2023-01-03 07:00:00")]))
    reduced.load_day(more, dt.date(2023, 1, 3))
    assert rows(reduced.read()) == rows(web.reduced(more))


def test_day_bounds_ignore_the_session_time_zone(spark):
    ev = events(spark, WEB_ROWS)
    with conf(spark, {"spark.sql.session.timeZone": "UTC"}):
        here = rows(web.device_lists(ev))
    with conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert rows(web.device_lists(ev)) == here


def test_missing_previous_year_stops_a_load(spark, tmp_path):
    with pytest.raises(LookupError):
        actors.cumulative_load_year(films(spark, ACTOR_ROWS), actors.actors_table(spark, str(tmp_path)), 2021)


def test_corrected_year_reaches_later_years(spark, tmp_path):
    old, path = films(spark, ACTOR_ROWS), str(tmp_path / "store")
    actors.yearly_load(spark, old, path, 2019, 2021)
    first = ACTOR_ROWS[0]
    late = old.union(films(spark, [first]).withColumns({"filmid": web.F.lit("late"), "year": web.F.lit(2019)}).select(*old.columns))
    table = actors.actors_table(spark, path)
    actors.cumulative_load_year(late, table, 2019, first=2019)
    assert table.published() == [2019]
    history = actors.yearly_load(spark, late, path, 2019, 2021)
    fresh = actors.yearly_load(spark, late, str(tmp_path / "fresh"), 2019, 2021)
    assert runs_of(history) == runs_of(fresh)
    assert table.read_one(2021).selectExpr("inline(films)").filter("filmid = 'late'").count() == 1


def test_working_folder_must_be_set(spark):
    assert work_root(spark)


CSV_SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def test_csv_reader_keeps_empty_strings_and_nulls_apart(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,""\n2,\n,"two\nlines"\n')
    assert sorted(map(tuple, read_checked(spark, str(tmp_path), CSV_SCHEMA).collect()), key=str) == [(1, ""), (2, None), (None, "two\nlines")]


def test_csv_file_is_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    lines = [f'{i},"a ""quoted"", text"' for i in range(2_000)]
    for name, more in {"lines": [], "breaks": ['-1,"two', 'lines"']}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.csv").write_text("\n".join(["a,b", *lines, *more]) + "\n")
    with conf(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        whole, broken = (read_checked(spark, str(tmp_path / name), CSV_SCHEMA) for name in ("lines", "breaks"))
        assert whole.select(F.spark_partition_id()).distinct().count() > 1
        assert {tuple(r) for r in whole.collect()} == {(i, 'a "quoted", text') for i in range(2_000)}
        assert broken.count() == 2_001 and broken.filter("a = -1").first().b == "two\nlines"


def test_csv_reader_rejects_wrong_values_and_headers(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "x.csv").write_text("a,b\nno number,x\n")
    with pytest.raises(Exception):
        text = read_checked(spark, str(tmp_path / "text"), CSV_SCHEMA)
        text.agg(parsed_rows(text)).collect()
    (tmp_path / "swapped").mkdir()
    (tmp_path / "swapped" / "x.csv").write_text("a,b\n1,x\n")
    (tmp_path / "swapped" / "y.csv").write_text("b,a\n1,x\n")
    with pytest.raises(Exception):
        read_checked(spark, str(tmp_path / "swapped"), CSV_SCHEMA).count()
