"""Actors by the number of shared films between them and the actor with the most films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.session import run_folder
from dimfold.sources.tables import read_input


def separation(credits: DataFrame, path: str) -> DataFrame:
    """Degrees of every actorid from the one with the most films, and the co-star that leads there.

    The search goes outwards one degree at a time, from actors to their films and on to the
    films' other actors. So a film with many actors costs one row for each, not one for each
    pair, and every film and actor is reached once. Each degree is written below ``path``, and
    the next one starts from the written rows.
    """
    spark = credits.sparkSession
    cast = credits.select("actorid", "filmid").distinct()
    cast.write.parquet(f"{path}/cast")
    cast = spark.read.schema(cast.schema).parquet(f"{path}/cast")
    reached = "actorid string, via_actorid string, degrees int"
    centre = cast.groupBy("actorid").agg(F.count("filmid").alias("films")).orderBy(F.desc("films"), "actorid").limit(1)
    latest = centre.select("actorid", F.lit(None).cast("string").alias("via_actorid"))
    degree = 0
    while True:
        latest.write.parquet(f"{path}/actors/degrees={degree}")
        latest = spark.read.schema("actorid string, via_actorid string").parquet(f"{path}/actors/degrees={degree}")
        found = spark.read.schema(reached).parquet(f"{path}/actors")
        if latest.isEmpty():
            return cast.select("actorid").distinct().join(found, "actorid", "left").select("actorid", "degrees", "via_actorid")
        # A film of an earlier degree has all its actors among those found, and adds none.
        films = cast.join(latest, "actorid").groupBy("filmid").agg(F.min("actorid").alias("via_actorid"))
        latest = cast.join(films, "filmid").join(found.select("actorid"), "actorid", "left_anti").groupBy("actorid").agg(F.min("via_actorid").alias("via_actorid"))
        degree += 1


def actor_separation(spark: SparkSession, root: str) -> DataFrame:
    """How many shared films separate each actor from the one with the most films, and through whom."""
    return separation(read_input(spark, root, "actor_films"), run_folder(spark, "actor_separation"))


ACTOR_SEPARATION_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT actorid, filmid FROM actor_films),
e AS (SELECT DISTINCT a.actorid AS x, b.actorid AS y FROM c a JOIN c b ON a.filmid = b.filmid AND a.actorid <> b.actorid),
centre AS (SELECT actorid FROM c GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1),
r(actorid, degrees) USING KEY (actorid) AS (
  SELECT actorid, 0 FROM centre
  UNION SELECT e.y, r.degrees + 1 FROM r JOIN e ON e.x = r.actorid LEFT JOIN recurring.r s ON s.actorid = e.y WHERE s.actorid IS NULL)
SELECT a.actorid, any_value(r.degrees) AS degrees, min(e.y) FILTER (v.degrees = r.degrees - 1) AS via_actorid
FROM (SELECT DISTINCT actorid FROM c) a LEFT JOIN r ON r.actorid = a.actorid LEFT JOIN e ON e.x = a.actorid LEFT JOIN r v ON v.actorid = e.y
GROUP BY a.actorid"""
