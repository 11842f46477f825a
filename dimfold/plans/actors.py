"""The actor dimension: yearly cumulative snapshots and their type-2 history.

Input ``actor_films`` has one row per actor credit on a film. The jobs here build:

* ``actors``: one row per actor and year from the actor's first film year on, with all
  films so far, the quality class of the latest rated year and whether the actor had a
  film that year. Stored partitioned by ``current_year``.
* ``actors_history_scd``: runs of unchanged (quality_class, is_active) per actor with
  inclusive year bounds. Stored partitioned by the as-of year ``current_year``, so a
  new as-of year is a new partition and the previous one stays untouched.

Every function named after a query takes ``(spark, root)`` where ``root`` is the folder
holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.classes import QUALITY_LABELS, quality_class
from dimfold.operators import checks, cumulative, scd
from dimfold.operators.cumulative import CumulativeSpec
from dimfold.operators.scd import ScdSpec
from dimfold.session import run_folder
from dimfold.sources.store import EditedTable, PartitionedTable, exists
from dimfold.sources.tables import ACTORS, ACTORS_HISTORY_SCD, FILM, INPUT_SCHEMAS, read_input

FIRST_YEAR, LAST_YEAR = 1970, 2021
SPEC = CumulativeSpec()
HISTORY = ScdSpec()

SNAPSHOT_SCHEMA = T.StructType([f for f in ACTORS.fields if f.name != "current_year"])
HISTORY_SCHEMA = T.StructType([f for f in ACTORS_HISTORY_SCD.fields if f.name != "current_year"])
SNAPSHOT_GUARDS = {"unique": ["actorid"], "domains": {"quality_class": QUALITY_LABELS}}


def actor_films(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "actor_films")


def actors_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{path}/actors", SNAPSHOT_SCHEMA, "current_year")


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{path}/actors_history_scd", HISTORY_SCHEMA, "current_year")


def snapshots(films: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR, with_films: bool = True) -> DataFrame:
    """Every actors snapshot from ``first`` to ``last``; ``with_films=False`` skips the arrays."""
    return cumulative.cumulative_backfill(films, first, last, SPEC, with_films)


def history_as_of(films: DataFrame, as_of: int, last: int = LAST_YEAR) -> DataFrame:
    """Type-2 history as of ``as_of`` from the slim snapshots up to it.

    A snapshot depends only on facts up to its own year, so the snapshots are always
    built through ``last`` and cut at ``as_of``: every history and snapshot of one job
    then shares a single plan, and Spark computes its shuffles once.
    """
    return scd.scd2_backfill(snapshots(films, FIRST_YEAR, last, with_films=False), as_of, HISTORY)


# ---------------------------------------------------------------- queries

def actor_films_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Drop exact repeated rows from actor_films."""
    return actor_films(spark, root).distinct()


def actor_films_rating_bands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films per release year and rating band, the band of each film's own
    rating by the quality-class edges (NULL rating as its own band), so the class
    thresholds can be checked against the raw ratings of every year."""
    films = actor_films(spark, root).select("filmid", "year", "rating").distinct()
    band = quality_class(F.col("rating"), F.when(F.col("rating").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    return films.groupBy("year", band.alias("rating_band")).agg(F.count_distinct("filmid").alias("films"))


def actor_films_key_check(spark: SparkSession, root: str) -> DataFrame:
    """(actorid, filmid) keys on more than one row or holding a NULL."""
    return checks.key_violations(actor_films(spark, root), ["actorid", "filmid"])


def actor_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and release year: films ordered by filmid, their mean rating and class."""
    r = cumulative.period_rollup(actor_films(spark, root), SPEC, True)
    return r.select("actorid", "year", "actor", "films", "avg_rating", "quality_class")


def actors_cumulative_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly snapshot 1970-2021 in one pass, written one partition per year."""
    table = actors_table(spark, run_folder(spark, "actors_cumulative_backfill"))
    snaps = snapshots(actor_films(spark, root))
    written = table.write_many(snaps, list(range(FIRST_YEAR, LAST_YEAR + 1)), unique=["actorid", "current_year"],
                               domains={"quality_class": QUALITY_LABELS})
    return written.select(*ACTORS.fieldNames())


def cumulative_load_year(films: DataFrame, table: PartitionedTable, year: int, first: int = FIRST_YEAR) -> DataFrame:
    """Load snapshot ``year`` from the stored snapshot ``year - 1``; only ``first`` has none.

    A rerun replaces the snapshot and withdraws what was built on it: the later snapshots,
    and the histories as of ``year`` and later that are stored beside them.
    """
    prev = table.read_one(None if year == first else year - 1)
    table.unpublish_after(year)
    history_table(table.spark, table.path.rsplit("/", 1)[0]).unpublish(lambda as_of: as_of >= year)
    snap = cumulative.cumulative_step(prev, films, year, SPEC, FILM)
    return table.write(snap, year, **SNAPSHOT_GUARDS).withColumn("current_year", F.lit(year))


def actors_cumulative_step(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 2021 from the stored 2020 snapshot and the 2021 films."""
    films = actor_films(spark, root)
    table = actors_table(spark, run_folder(spark, "actors_cumulative_step"))
    table.write(snapshots(films, FIRST_YEAR, LAST_YEAR - 1).filter(F.col("current_year") == LAST_YEAR - 1),
                LAST_YEAR - 1, **SNAPSHOT_GUARDS)
    return cumulative_load_year(films, table, LAST_YEAR).select(*ACTORS.fieldNames())


def actor_change_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and snapshot year: change flag and run number of (class, activity)."""
    snaps = snapshots(actor_films(spark, root), with_films=False)
    return scd.change_streaks(snaps, HISTORY)


def actors_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Whole type-2 history as of 2021 in one pass; replaces the stored table."""
    table = history_table(spark, run_folder(spark, "actors_scd_backfill"))
    hist = history_as_of(actor_films(spark, root), LAST_YEAR)
    table.write(hist, LAST_YEAR)
    return table.read([LAST_YEAR]).select(*ACTORS_HISTORY_SCD.fieldNames())


def _update_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    films = actor_films(spark, root)
    prev = history_as_of(films, LAST_YEAR - 1)
    snap = snapshots(films, with_films=False).filter(F.col("current_year") == LAST_YEAR)
    return prev, snap


def actors_scd_classify(spark: SparkSession, root: str) -> DataFrame:
    """Records of the 2021 history update labelled historical, unchanged, changed or new."""
    prev, snap = _update_inputs(spark, root)
    return scd.scd2_classify(prev, snap, LAST_YEAR, HISTORY)


def history_load_year(table: PartitionedTable, snapshot: DataFrame, year: int, first: int = FIRST_YEAR) -> DataFrame:
    """Write history as of ``year`` from the stored history as of ``year - 1``; a rerun
    withdraws the later ones."""
    prev = table.read_one(None if year == first else year - 1)
    table.unpublish_after(year)
    hist = scd.scd2_incremental(prev, snapshot, year, HISTORY)
    return table.write(hist, year)


def actors_scd_incremental(spark: SparkSession, root: str) -> DataFrame:
    """History as of 2021 from the stored 2020 history and the 2021 snapshot."""
    table = history_table(spark, run_folder(spark, "actors_scd_incremental"))
    prev, snap = _update_inputs(spark, root)
    table.write(prev, LAST_YEAR - 1)
    history_load_year(table, snap, LAST_YEAR)
    return table.read([LAST_YEAR]).select(*ACTORS_HISTORY_SCD.fieldNames())


def actor_state_as_of(spark: SparkSession, root: str, year: int = 2015) -> DataFrame:
    """Each actor's class and activity in ``year``, read from the history as of 2021."""
    return scd.state_as_of(history_as_of(actor_films(spark, root), LAST_YEAR), year, HISTORY)


def actor_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Actors per (quality_class, is_active) in the 2021 snapshot."""
    snap = snapshots(actor_films(spark, root), with_films=False).filter(F.col("current_year") == LAST_YEAR)
    return snap.groupBy("quality_class", "is_active").agg(F.count(F.lit(1)).alias("actors"))


def actor_class_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows per quality_class value and whether it is a known label."""
    snaps = snapshots(actor_films(spark, root), with_films=False)
    return checks.domain_profile(snaps, "quality_class", QUALITY_LABELS)


def actor_snapshot_films_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per film element of the 2021 snapshots, with its 1-based position."""
    snap = snapshots(actor_films(spark, root)).filter(F.col("current_year") == LAST_YEAR)
    return snap.select("actorid", F.posexplode("films").alias("pos", "f")).select(
        "actorid", (F.col("pos") + 1).cast("int").alias("position"),
        "f.film", "f.votes", "f.rating", "f.filmid")


class ActorDimension:
    """Both actor tables in one place, kept so that late credits can change stored years."""

    def __init__(self, spark: SparkSession, path: str):
        self.actors = EditedTable(spark, f"{path}/actors", SNAPSHOT_SCHEMA, "current_year", T.IntegerType())
        self.history = EditedTable(spark, f"{path}/actors_history_scd", HISTORY_SCHEMA, "current_year", T.IntegerType())

    def build(self, films: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> None:
        """Write every snapshot from ``first`` to ``last`` and the history as of ``last``."""
        self._write(snapshots(films, first, last), range(first, last + 1))
        self.history.write(scd.scd2_backfill(snapshots(films, first, last, with_films=False), last, HISTORY), [last])

    def _write(self, rows: DataFrame, years: range) -> None:
        self.actors.write(rows, years, unique=["actorid", "current_year"], domains={"quality_class": QUALITY_LABELS})

    def restate(self, films: DataFrame, late_year: int, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
        """Bring the credits of ``late_year`` into the stored tables; returns the rows this changes.

        ``films`` holds all credits, the late ones included. Snapshots before ``late_year``
        cannot change and are not read. From then on only actors with a late credit are
        built anew; the rows of all others are copied. The report compares the two editions
        before they are exchanged, and is stored: columns of both, and ``films_added``. If
        nothing differs, nothing is written.
        """
        affected = films.filter(F.col("year") == late_year).select("actorid").distinct()
        years = range(late_year, last + 1)
        stored = self.actors.read(years)
        restated = snapshots(films.join(affected, "actorid", "left_semi"), first, last).filter(F.col("current_year") >= late_year)
        old = stored.join(affected, "actorid", "left_semi").alias("old")
        pairs = old.join(restated.alias("new"), ["actorid", "current_year"], "full")
        columns = [c for c in SNAPSHOT_SCHEMA.fieldNames() if c != "actorid"]
        same = F.struct(*[F.col(f"old.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in columns]))
        films_in = [F.coalesce(F.size(f"{side}.films"), F.lit(0)) for side in ("new", "old")]
        found = pairs.filter(~same).select(
            "actorid", "current_year", F.col("old.quality_class").alias("old_quality_class"), F.col("new.quality_class").alias("new_quality_class"),
            F.col("old.is_active").alias("old_is_active"), F.col("new.is_active").alias("new_is_active"), (films_in[0] - films_in[1]).alias("films_added"))
        report = f"{run_folder(films.sparkSession, 'restated_actors')}/changes"
        found.write.parquet(report)
        changes = films.sparkSession.read.schema(found.schema).parquet(report)
        if not changes.isEmpty():
            self._write(stored.join(affected, "actorid", "left_anti").unionByName(restated), years)
        runs = self.history.read([last])
        slim = snapshots(films.join(affected, "actorid", "left_semi"), first, last, with_films=False)
        rebuilt = runs.join(affected, "actorid", "left_anti").unionByName(scd.scd2_backfill(slim, last, HISTORY))
        # Compared anew, not by the report: a restatement that stopped in between still ends here.
        if not changes.isEmpty() or not rebuilt.exceptAll(runs).isEmpty():
            self.history.write(rebuilt, [last])
        return changes


def actors_late_year_restatement(spark: SparkSession, root: str, late_year: int = 2010) -> DataFrame:
    """Snapshot rows that change when the credits of 2010 arrive after all years were stored."""
    films = actor_films(spark, root)
    dimension = ActorDimension(spark, run_folder(spark, "actors_late_year_restatement"))
    dimension.build(films.filter(F.col("year") != late_year))
    return dimension.restate(films, late_year)


def film_credits_prior_class(spark: SparkSession, root: str) -> DataFrame:
    """Each film credit with its actor's class and activity in the year before release.

    That is what was known about the actor when the film came out, so a film's own rating
    never enters its row.
    """
    films = actor_films(spark, root)
    credits = films.select("actorid", "filmid", "year", "rating").distinct()
    prior = {"quality_class": "prior_quality_class", "is_active": "prior_is_active"}
    return scd.join_as_of(credits, history_as_of(films, LAST_YEAR), F.col("year") - 1, prior, HISTORY)


FACTS_NO_YEAR = T.StructType([f for f in INPUT_SCHEMAS["actor_films"].fields if f.name != "year"])


def year_facts(spark: SparkSession, staged: str, year: int) -> DataFrame:
    """The staged facts of ``year`` (empty when the year has none)."""
    folder = f"{staged}/year={year}"
    df = (spark.read.schema(FACTS_NO_YEAR).parquet(folder) if exists(spark, folder)
          else spark.createDataFrame([], FACTS_NO_YEAR))
    return df.withColumn("year", F.lit(year))


def yearly_load(spark: SparkSession, films: DataFrame, path: str, first: int = FIRST_YEAR,
                last: int = LAST_YEAR) -> DataFrame:
    """The yearly actor job over ``first..last`` against the store at ``path``.

    For each year it writes the snapshot (cumulative step from the stored previous
    year) and the history as of that year (incremental step from the stored previous
    history). Both are checked before they are published. Rerunning a year rewrites
    the same partitions; after a stop the job resumes at the first year whose snapshot
    or history is not yet published. Returns the history as of ``last``.
    """
    actors, history = actors_table(spark, path), history_table(spark, path)
    done = set(actors.published()) & set(history.published())
    start = first
    while start in done and start <= last:
        start += 1
    if start > last:
        return history.read([last]).select(*ACTORS_HISTORY_SCD.fieldNames())
    # One pass partitions the facts by year, so each yearly load reads only its year's
    # folder instead of filtering the whole table again.
    staged = f"{path}/staged_films"
    films.filter(F.col("year").between(start, last)).write.mode("overwrite").partitionBy("year").parquet(staged)
    for year in range(start, last + 1):
        snap = cumulative_load_year(year_facts(spark, staged, year), actors, year, first)
        history_load_year(history, snap.select("actorid", "current_year", "quality_class", "is_active"), year, first)
    return history.read([last]).select(*ACTORS_HISTORY_SCD.fieldNames())


def actor_dimension_yearly_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the yearly job for 1970-2021 on an empty store; the history as of 2021."""
    return yearly_load(spark, actor_films(spark, root), run_folder(spark, "actor_dimension_yearly_load"))
