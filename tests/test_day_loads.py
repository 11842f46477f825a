"""Loads by day that stop, resume and repeat, and rows set aside. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimfold.plans import costars, players, references, web_archive
from dimfold.operators.asof import last_known
from dimfold.sources.tables import INPUT_SCHEMAS
from test_cases import WEB_ROWS, events

DAYS = [dt.date(2016, 1, d) for d in (1, 2, 3)]


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def matches(spark, plays):
    """Details and records of matches given as (match, day, {player: (kills, won)})."""
    details = [dict(match_id=m, player_gamertag=p, player_total_kills=k, player_total_deaths=1, did_win=w) for m, _, who in plays for p, (k, w) in who.items()]
    records = [dict(match_id=m, completion_date=d and dt.datetime.combine(d, dt.time(23, 59))) for m, d, _ in plays]
    return tuple(spark.createDataFrame([tuple(r.get(c) for c in INPUT_SCHEMAS[t].fieldNames()) for r in found], INPUT_SCHEMAS[t])
                 for t, found in (("match_details", details * 2), ("match_records", records)))


PLAYS = [("m1", DAYS[0], {"a": (3, 1), "b": (None, 0)}), ("m2", DAYS[1], {"a": (1, 0), "A": (2, 1)}), ("m3", DAYS[2], {"b": (5, 1)}), ("m4", None, {"c": (9, 1)})]


def test_careers_resume_and_take_corrected_days(spark, tmp_path, monkeypatch):
    careers, load_day, loaded = players.PlayerCareers(spark, str(tmp_path / "kept")), players.PlayerCareers.load_day, []

    def stopping(self, day, done):
        if len(loaded) == 2:
            raise KeyboardInterrupt
        loaded.append(day)
        load_day(self, day, done)
    monkeypatch.setattr(players.PlayerCareers, "load_day", stopping)
    with pytest.raises(KeyboardInterrupt):
        careers.load(*matches(spark, PLAYS))
    monkeypatch.setattr(players.PlayerCareers, "load_day", lambda self, day, done: (loaded.append(day), load_day(self, day, done)))
    whole = rows(careers.load(*matches(spark, PLAYS)))
    assert loaded == DAYS
    found = {r.player_gamertag: tuple(r)[1:] for r in careers.careers.read_one(careers.careers.latest()).collect()}
    assert found == {"a": (2, 1, 4, 2, DAYS[0], DAYS[1]), "A": (1, 1, 2, 1, DAYS[1], DAYS[1]), "b": (2, 1, 5, 2, DAYS[0], DAYS[2])}
    # The same day again changes nothing; a corrected one drops who no longer played.
    assert rows(careers.load(*matches(spark, PLAYS), again=[DAYS[1]])) == whole
    corrected = [PLAYS[0], ("m2", DAYS[1], {"a": (7, 1)}), *PLAYS[2:]]
    fresh = players.PlayerCareers(spark, str(tmp_path / "fresh")).load(*matches(spark, corrected))
    assert rows(careers.load(*matches(spark, corrected), again=[DAYS[1]])) == rows(fresh)


def test_a_day_reads_the_stored_careers_once(spark, tmp_path, monkeypatch):
    write, plans = players.merge.upsert_with, []
    monkeypatch.setattr(players.merge, "upsert_with", lambda *given: (plans.append(write(*given)), plans[-1])[1])
    players.PlayerCareers(spark, str(tmp_path)).load(*matches(spark, PLAYS))
    assert len(plans) == 3
    assert plans[-1]._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 2


def test_upsert_with_updates_shared_keys_only(spark):
    stored, batch = (spark.createDataFrame(found, "k string, n long") for found in ([("a", 1), ("b", None), (None, 5)], [("a", 2), ("c", 3), (None, 7)]))
    got = players.merge.upsert_with(stored, batch, ["k"], {"n": lambda old, new: old + new})
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("a", 3), ("b", None), ("c", 3), (None, 5), (None, 7)], key=str)


def test_archive_resumes_and_keeps_other_days(spark, tmp_path, monkeypatch):
    ev = events(spark, WEB_ROWS * 2).withColumn("received_at", F.expr("timestamp_ntz '2023-03-01' + make_interval(0, 0, 0, int(substring(url, 3)) % 3)"))
    ev = ev.union(ev.limit(3))
    archive, write, written = web_archive.archive_table(spark, str(tmp_path)), web_archive.PartitionedTable.write, []

    def stopping(self, df, value, **more):
        if len(written) == 1:
            raise KeyboardInterrupt
        written.append(value)
        return write(self, df, value, **more)
    monkeypatch.setattr(web_archive.PartitionedTable, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        web_archive.load_batches(ev, archive)
    monkeypatch.setattr(web_archive.PartitionedTable, "write", lambda self, df, value, **more: (written.append(value), write(self, df, value, **more)))
    web_archive.load_batches(ev, archive)
    assert written == [dt.date(2023, 3, d) for d in (1, 2, 3)]
    assert rows(archive.read().select(*ev.columns)) == rows(ev.distinct())
    counts = rows(web_archive.archived_days(archive))
    web_archive.load_batches(ev, archive, again=[dt.date(2023, 3, 2)])
    assert written[3:] == [dt.date(2023, 3, 2)] and rows(web_archive.archived_days(archive)) == counts
    assert sum(r.hits + r.replays for r in web_archive.archived_days(archive).collect()) == ev.count()


def test_archive_batches_read_their_own_hits_only(spark, tmp_path, monkeypatch):
    ev = events(spark, WEB_ROWS).withColumn("received_at", F.expr("timestamp_ntz '2023-03-01' + make_interval(0, 0, 0, int(substring(url, 3)) % 3)"))
    archive, write, read = web_archive.archive_table(spark, str(tmp_path)), web_archive.PartitionedTable.write, {}
    monkeypatch.setattr(web_archive.PartitionedTable, "write", lambda self, df, value, **more: (read.update({value: df.inputFiles()}), write(self, df, value, **more)))
    web_archive.load_batches(ev, archive, again=[dt.date(2023, 3, 9)])
    assert read.pop(dt.date(2023, 3, 9)) == [] and len(read) == 3
    assert all(files and all(f"received_on={day}/" in f for f in files) for day, files in read.items())


def test_rows_with_broken_references_are_set_aside_once(spark, tmp_path):
    awards = spark.createDataFrame([("m1", "a", 1), ("m1", "a", 1), ("m9", "a", 9), ("m1", "A", 1), ("m1", "a", None)], "match_id string, player_gamertag string, medal_id long")
    tables = {"match_records": spark.createDataFrame([("m1",)], "match_id string"), "medals": spark.createDataFrame([(1,), (1,)], "medal_id long"),
              "match_details": spark.createDataFrame([("m1", "a"), ("m1", "a")], "match_id string, player_gamertag string")}
    checks = references.REFERENCES["medals_matches_players"]
    written = references.split_by_references(awards, checks, tables, str(tmp_path / "awards"))
    assert rows(written.select(awards.columns)) == rows(awards)
    aside = {(r.match_id, r.player_gamertag): r.broken_references for r in written.filter("quarantined").collect()}
    assert aside == {("m9", "a"): ["award_match", "award_medal", "award_player"], ("m1", "A"): ["award_player"]}
    losses = {r.reference: tuple(r)[1:] for r in references.reference_losses(written, checks).collect()}
    assert losses == {"award_match": (5, 0, 1, 1), "award_medal": (5, 1, 1, 1), "award_player": (5, 0, 2, 2)}
    empty = references.split_by_references(awards.limit(0), checks, tables, str(tmp_path / "empty"))
    assert {tuple(r)[1:] for r in references.reference_losses(empty, checks).collect()} == {(0, 0, 0, 0)}


def test_last_known_value_crosses_hours_and_takes_the_smallest_of_one_time(spark):
    facts = spark.createDataFrame([(1, "2023-01-01 08:59:00", 5), (1, "2023-01-01 08:59:00", 4), (1, "2023-01-01 10:30:00", 9), (2, None, 1), (None, "2023-01-01 08:00:00", 1)], "k long, at string, v long")
    asked = spark.createDataFrame([(1, "2023-01-01 08:00:00"), (1, "2023-01-01 08:59:00"), (1, "2023-01-03 00:00:00"), (1, "2023-01-01 10:00:00"), (1, "2023-01-01 10:00:00"),
                                   (1, "2023-01-01 10:30:00"), (2, "2023-01-01 09:00:00"), (None, "2023-01-01 09:00:00"), (1, None)], "k long, at string")
    facts, asked = (df.withColumn("at", F.col("at").cast("timestamp_ntz")) for df in (facts, asked))
    got = sorted(((r.k, r["at"] and r["at"].strftime("%d %H:%M"), r.last) for r in last_known(asked, facts, "k", "at", "v", "last").collect()), key=str)
    assert got == sorted([(1, "01 08:00", None), (1, "01 08:59", 4), (1, "01 10:00", 4), (1, "01 10:00", 4), (1, "01 10:30", 9), (1, "03 00:00", 9),
                          (2, "01 09:00", None), (None, "01 09:00", None), (1, None, None)], key=str)


def test_separation_of_a_chain_and_an_island(spark, tmp_path):
    cast = {"f1": "ab", "f2": "ac", "f3": "a", "f4": "bd", "f5": "cd", "f6": "de", "f7": "xy"}
    credits = spark.createDataFrame([(actor, film) for film, who in cast.items() for actor in who] * 2, "actorid string, filmid string")
    got = {r.actorid: (r.degrees, r.via_actorid) for r in costars.separation(credits, str(tmp_path / "chain")).collect()}
    # a and d have three films each; the smaller name is the centre.
    assert got == {"a": (0, None), "b": (1, "a"), "c": (1, "a"), "d": (2, "b"), "e": (3, "d"), "x": (None, None), "y": (None, None)}
    assert costars.separation(credits.limit(0), str(tmp_path / "none")).count() == 0
