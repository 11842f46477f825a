"""Arena players: a career table kept current one day of matches at a time, and skill ratings.

Two tables hold the careers. ``player_days`` has each player's share of every day, partitioned
by day; ``player_career`` holds the sums. A day that comes for the first time is added to the
careers of its players. A day that comes again replaces its share, and the careers are summed
anew from the shares, so that a corrected or repeated day never counts twice.
"""

from __future__ import annotations

import datetime as dt
import math
import operator
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import merge
from dimfold.operators.ratings import side_strengths
from dimfold.plans.matches import unique_details
from dimfold.session import run_folder
from dimfold.sources.store import EditedTable, versioned
from dimfold.sources.tables import read_input

PLAYER = "player_gamertag"
SUMS = ["games", "wins", "kills", "deaths"]
SHARE = T.StructType([T.StructField(PLAYER, T.StringType()), *[T.StructField(c, T.LongType()) for c in SUMS]])
CAREER = T.StructType([*SHARE.fields, T.StructField("first_played", T.DateType()), T.StructField("last_played", T.DateType())])
# How a day's share changes a stored career.
ADDED = {**dict.fromkeys(SUMS, operator.add), "first_played": F.least, "last_played": F.greatest}


def day_shares(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Games, wins, kills and deaths per player and ``played_on``, the day a match was finished."""
    played = matches.filter(F.col("completion_date").isNotNull()).select("match_id", F.to_date("completion_date").alias("played_on"))
    rows = unique_details(details, "player_total_kills", "player_total_deaths", "did_win").join(played, "match_id")
    return rows.groupBy(PLAYER, "played_on").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("did_win") == 1).alias("wins"),
        F.coalesce(F.sum("player_total_kills"), F.lit(0)).alias("kills"), F.coalesce(F.sum("player_total_deaths"), F.lit(0)).alias("deaths"))


def summed(careers: DataFrame) -> DataFrame:
    """One career per player out of several partial ones."""
    return careers.groupBy(PLAYER).agg(*[F.sum(c).alias(c) for c in SUMS], F.min("first_played").alias("first_played"), F.max("last_played").alias("last_played"))


class PlayerCareers:
    """``player_career`` and the day shares it is summed from, below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = EditedTable(spark, f"{path}/player_days", SHARE, "played_on", T.DateType())
        self.careers = versioned(spark, f"{path}/player_career", CAREER)

    def loaded(self) -> set[dt.date]:
        """The days that the present careers include."""
        return {dt.date.fromisoformat(day) for day in self.careers.notes().values()}

    def _partial(self, days: Iterable[dt.date]) -> DataFrame:
        return self.days.read(days).select("*", F.col("played_on").alias("first_played"), F.col("played_on").alias("last_played")).drop("played_on")

    def load_day(self, day: dt.date, loaded: set[dt.date]) -> None:
        """Bring the stored share of ``day`` into the careers, which include the days ``loaded``."""
        if day in loaded:
            careers = summed(self._partial(loaded))
        else:
            careers = merge.upsert_with(self.careers.read_one(self.careers.latest()), self._partial([day]), [PLAYER], ADDED)
        self.careers.write(careers, self.careers.next(), note=day.isoformat())

    def load(self, details: DataFrame, matches: DataFrame, again: Iterable[dt.date] = ()) -> DataFrame:
        """Load every day not yet loaded, and those in ``again`` once more; the careers.

        The shares of all these days are written in one pass over the matches. The careers
        then take them day by day, so a load that was stopped goes on at the first day missing.
        """
        again, loaded = set(again), self.loaded()
        due = matches.filter(F.col("completion_date").isNotNull() & ~F.to_date("completion_date").isin(list(loaded - again)))
        days = sorted({r[0] for r in due.select(F.to_date("completion_date")).distinct().collect()} | again)
        if days:
            self.days.write(day_shares(details, due), days)
        for day in days:
            self.load_day(day, loaded)
            loaded.add(day)
        return self.careers.read_one(self.careers.latest())


def player_career_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Every player's career, loaded one day of finished matches at a time into an empty table."""
    careers = PlayerCareers(spark, run_folder(spark, "player_career_daily_load"))
    return careers.load(read_input(spark, root, "match_details"), read_input(spark, root, "match_records"))


def player_skill_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every player's rating by whom they won and lost against; 1500 is the mean, 400 more win ten times as often.

    Players of one team form a side, and a player without a team is a side alone.
    """
    finished = read_input(spark, root, "match_records").filter("is_match_over").select("match_id")
    rows = unique_details(read_input(spark, root, "match_details"), "team_id", "did_win").join(finished, "match_id")
    side = F.struct("team_id", F.when(F.col("team_id").isNull(), F.col(PLAYER)).alias("alone"))
    results = rows.select(F.col("match_id").alias("match"), side.alias("side"), F.col(PLAYER).alias("player"), F.coalesce(F.col("did_win") == 1, F.lit(False)).alias("won"))
    strengths = side_strengths(results, run_folder(spark, "player_skill_ratings"))
    return strengths.select(F.col("player").alias(PLAYER), "matches", (1500 + 400 / math.log(10) * F.col("strength")).alias("skill_rating"))


PLAYER_CAREER_DAILY_LOAD_SQL = """
SELECT player_gamertag, count(*) AS games, count(*) FILTER (did_win = 1) AS wins,
       CAST(coalesce(sum(player_total_kills), 0) AS BIGINT) AS kills, CAST(coalesce(sum(player_total_deaths), 0) AS BIGINT) AS deaths,
       CAST(min(completion_date) AS DATE) AS first_played, CAST(max(completion_date) AS DATE) AS last_played
FROM (SELECT DISTINCT * FROM match_details) JOIN match_records USING (match_id) WHERE completion_date IS NOT NULL GROUP BY player_gamertag"""
