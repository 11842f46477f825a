"""Box-score deduplication of ``game_details``.

The feed loads some lines more than once under a new ``id`` (and some corrected
copies with other values); the line with the lowest ``id`` per (game, team, player)
is the one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import dedup
from dimfold.session import run_folder
from dimfold.sources.store import versioned
from dimfold.sources.tables import INPUT_SCHEMAS, read_input

GRAIN = ["game_id", "team_id", "player_id"]


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-id line per (game_id, team_id, player_id), published as a new version."""
    kept = dedup.keep_first(read_input(spark, root, "game_details"), GRAIN, "id")
    table = versioned(spark, f"{run_folder(spark, 'game_details_dedup')}/game_details", INPUT_SCHEMAS["game_details"])
    return table.write(kept, 1)


def game_details_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lines that deduplication deletes, with the id kept in their place."""
    return dedup.duplicates_of_first(read_input(spark, root, "game_details"), GRAIN, "id")


def player_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Games of every two players with or against each other, and the points of each.

    Players meet within a game, whose few dozen lines are joined with themselves. All lines of
    a game are brought together once. The pairs are then summed by players alone, which keeps
    no more sums than there are pairs of players, however many games they played.
    """
    lines = dedup.keep_first(read_input(spark, root, "game_details").select("id", *GRAIN, "min", "pts").repartition("game_id"), GRAIN, "id").filter("min IS NOT NULL")
    # A player with lines for several teams in one game can meet the same player there more than once.
    lines = lines.select(*GRAIN, "pts", (F.count(F.lit(1)).over(Window.partitionBy("game_id", "player_id")) > 1).alias("many"))
    a, b = (lines.select("game_id", *[F.col(c).alias(f"{c}_{side}") for c in ("team_id", "player_id", "pts", "many")]) for side in "ab")
    relation = F.when(F.col("team_id_a") == F.col("team_id_b"), "teammates").otherwise("opponents").alias("relation")
    pair, points = ["player_a", "player_b", "relation"], ["points_a", "points_b"]
    met = a.join(b, "game_id").filter("player_id_a < player_id_b").select(
        "game_id", F.col("player_id_a").alias("player_a"), F.col("player_id_b").alias("player_b"), relation,
        F.col("pts_a").cast("long").alias("points_a"), F.col("pts_b").cast("long").alias("points_b"), (F.col("many_a") | F.col("many_b")).alias("many"))
    repeated = met.filter("many").groupBy("game_id", *pair).agg(*[F.sum(c).alias(c) for c in points])
    games = met.filter("NOT many").select(*pair, *points).unionByName(repeated.select(*pair, *points))
    return games.groupBy(*pair).agg(F.count(F.lit(1)).alias("games"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in points])


GAME_RESULTS = T.StructType([T.StructField(c, T.LongType()) for c in ("game_id", "team_a", "team_b", "points_a", "points_b")])


def game_results(lines: DataFrame) -> DataFrame:
    """Both teams of every game with their points; games without exactly two teams are left out."""
    scores = lines.groupBy("game_id", "team_id").agg(F.coalesce(F.sum("pts"), F.lit(0)).alias("points"))
    team = F.struct("team_id", "points")
    games = scores.groupBy("game_id").agg(F.count(F.lit(1)).alias("teams"), F.min(team).alias("a"), F.max(team).alias("b")).filter("teams = 2")
    return games.selectExpr("game_id", "a.team_id AS team_a", "b.team_id AS team_b", "a.points AS points_a", "b.points AS points_b")


def standings(results: DataFrame) -> DataFrame:
    """Games, wins, losses, draws and points of every team."""
    sides = results.select(F.inline(F.array(*[
        F.struct(F.col(f"team_{own}").alias("team_id"), F.col(f"points_{own}").alias("own"), F.col(f"points_{other}").alias("other")) for own, other in ("ab", "ba")])))
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > F.col("other")).alias("wins"), F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("draws"), F.sum("own").alias("points_for"), F.sum("other").alias("points_against"))


def game_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the table ``game_results`` and return the standings computed from it."""
    lines = dedup.keep_first(read_input(spark, root, "game_details").select("id", *GRAIN, "pts"), GRAIN, "id")
    table = versioned(spark, f"{run_folder(spark, 'game_results_job')}/game_results", GAME_RESULTS)
    return standings(table.write(game_results(lines), 1))


GAME_DETAILS_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY id) AS rn
  FROM game_details) WHERE rn = 1"""

GAME_DETAILS_DUPLICATE_IDS_SQL = """
SELECT id, min(id) OVER (PARTITION BY game_id, team_id, player_id) AS kept_id, game_id, team_id, player_id
FROM game_details QUALIFY id > kept_id"""

PLAYER_MATCHUPS_SQL = f"""
WITH g AS (SELECT * FROM ({GAME_DETAILS_DEDUP_SQL}) WHERE min IS NOT NULL)
SELECT a.player_id AS player_a, b.player_id AS player_b, CASE WHEN a.team_id = b.team_id THEN 'teammates' ELSE 'opponents' END AS relation,
       count(DISTINCT a.game_id) AS games, CAST(coalesce(sum(a.pts), 0) AS BIGINT) AS points_a, CAST(coalesce(sum(b.pts), 0) AS BIGINT) AS points_b
FROM g a JOIN g b ON a.game_id = b.game_id AND a.player_id < b.player_id GROUP BY ALL"""

GAME_RESULTS_JOB_SQL = f"""
WITH s AS (SELECT game_id, team_id, coalesce(sum(pts), 0) AS points, count(*) OVER (PARTITION BY game_id) AS teams
           FROM ({GAME_DETAILS_DEDUP_SQL}) GROUP BY game_id, team_id)
SELECT a.team_id, count(*) AS games, count(*) FILTER (a.points > b.points) AS wins, count(*) FILTER (a.points < b.points) AS losses,
       count(*) FILTER (a.points = b.points) AS draws, CAST(sum(a.points) AS BIGINT) AS points_for, CAST(sum(b.points) AS BIGINT) AS points_against
FROM s a JOIN s b ON a.game_id = b.game_id AND a.team_id <> b.team_id WHERE a.teams = 2 GROUP BY a.team_id"""
