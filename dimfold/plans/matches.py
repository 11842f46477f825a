"""Match analytics over the arena tables: player views, leaderboards, medal counts per
map, bucketed fact tables and the match job that ties them together.

Tables: ``match_records`` (one row per match), ``match_details`` (one row per player
in a match), ``medals_matches_players`` (one row per medal type a player earned in a
match, with a ``count``), and the fixed lookups ``medals`` and ``maps``.

Two families of results:

* Plain results answer the leaderboard questions at their natural grain: matches are
  counted once, kills are averaged over a player's own rows.
* ``*_fanout`` results reproduce the join of details, matches and medal rows on
  ``match_id`` alone, where a match with p detail rows and q medal rows weighs p*q.
  Their aggregates are computed from per-match counts and sums, joined once per
  match, so the p*q pairs are never materialised; only ``match_fact_join_fanout``,
  whose rows are the pairs, builds them.

Lookups of medals and maps are broadcast after their size is checked; matches grow
with the data and are joined by shuffle (or bucket) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.operators import joins
from dimfold.session import conf, run_folder
from dimfold.sources import bucketed
from dimfold.sources.tables import read_input

KILLING_SPREE = "Killing Spree"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_input(spark, root, name)


# ---------------------------------------------------------------- views and checks

def player_performance(spark: SparkSession, root: str) -> DataFrame:
    """Seven-column view of each player's performance in a match."""
    return table(spark, root, "match_details").select(
        "match_id", "player_gamertag", "player_total_kills", "player_total_headshots",
        "player_total_weapon_damage", "player_total_assists", "player_total_deaths")


def medal_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct medal types."""
    return table(spark, root, "medals").select("medal_id", "classification", "name", "description").distinct()


def match_details_distinct(spark: SparkSession, root: str) -> DataFrame:
    """match_details without exact repeated rows."""
    return table(spark, root, "match_details").distinct()


def medal_award_key_check(spark: SparkSession, root: str) -> DataFrame:
    """(match, player, medal) keys on more than one row, and whether their counts differ."""
    awards = table(spark, root, "medals_matches_players")
    keys = ["match_id", "player_gamertag", "medal_id"]
    return (awards.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("count").alias("__c"),
                 F.max(F.col("count").isNull().cast("int")).alias("__n"))
            .filter(F.col("rows") > 1)
            .select(*keys, "rows", ((F.col("__c") + F.col("__n")) > 1).alias("counts_differ")))


def maps_lookup(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "maps")


def matches_without_map(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose mapid is NULL or unknown to maps (a NULL key never matches)."""
    m = table(spark, root, "match_records").select("match_id", "mapid")
    known = joins.fixed(maps_lookup(spark, root).select("mapid"))
    return m.join(known, "mapid", "left_anti").select("match_id", "mapid")


def medal_awards_orphan_players(spark: SparkSession, root: str) -> DataFrame:
    """Award rows whose player has no detail row in that match (gamertags as stored)."""
    awards = table(spark, root, "medals_matches_players")
    players = table(spark, root, "match_details").select("match_id", "player_gamertag").distinct()
    return awards.join(players, ["match_id", "player_gamertag"], "left_anti").select(
        "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"))


def medal_types(spark: SparkSession, root: str) -> DataFrame:
    """One row per medal type: exact copies in medals collapse."""
    return table(spark, root, "medals").select("medal_id", "classification", "name").distinct()


def medal_awards_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Award rows with their medal's classification and name; unknown medals dropped."""
    awards = table(spark, root, "medals_matches_players")
    out = joins.lookup(awards, medal_types(spark, root), "medal_id",
                       [F.col("classification"), F.col("name")], how="inner")
    return out.select("match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"),
                      "classification", "name")


def medals_maps_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Medals paired with maps of the same name (an explicit broadcast of maps)."""
    medals = table(spark, root, "medals").alias("md")
    maps = joins.fixed(maps_lookup(spark, root)).alias("mp")
    return medals.join(maps, F.col("md.name") == F.col("mp.name"), "inner").select(
        "md.medal_id", "md.classification", "md.name", "mp.mapid", F.col("mp.description").alias("map_description"))


# ---------------------------------------------------------------- plain leaderboards

def unique_details(details: DataFrame, *cols: str) -> DataFrame:
    """Detail rows with exact copies removed, projected to ``cols`` before the shuffle.

    Rows equal in (match_id, player_gamertag) are exact copies, so the distinct
    projection that keeps that pair keeps one row per copy group, as a distinct over
    all twelve columns would, while shuffling only the columns the query reads.
    """
    return details.select("match_id", "player_gamertag", *cols).distinct()


def kills_per_player(details: DataFrame) -> DataFrame:
    return unique_details(details, "player_total_kills").groupBy("player_gamertag").agg(
        F.avg("player_total_kills").alias("avg_kills"), F.count_distinct("match_id").alias("games"))


def avg_kills_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Mean kills per game for every player; exact repeated rows once."""
    return kills_per_player(table(spark, root, "match_details"))


def top_players_by_avg_kills(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` players with the highest mean kills; ties by gamertag ascending."""
    ranked = avg_kills_per_player(spark, root).filter(F.col("avg_kills").isNotNull())
    order = [F.col("avg_kills").desc(), F.col("player_gamertag").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "player_gamertag", "avg_kills")


def most_played_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Matches per playlist_id, NULL as its own group."""
    return table(spark, root, "match_records").groupBy("playlist_id").agg(F.count(F.lit(1)).alias("times_played"))


def most_played_map(spark: SparkSession, root: str) -> DataFrame:
    """Matches per mapid, NULL as its own group."""
    return table(spark, root, "match_records").groupBy("mapid").agg(F.count(F.lit(1)).alias("times_played"))


def killing_spree_awards(awards: DataFrame, medals: DataFrame, name: str = KILLING_SPREE) -> DataFrame:
    """Distinct award rows of the medal named ``name``; the filter runs before the dedup."""
    ids = medals.filter(F.col("name") == name).select("medal_id").distinct()
    return awards.join(joins.fixed(ids), "medal_id", "left_semi").distinct()


def sprees_by_map(awards: DataFrame, matches: DataFrame, maps: DataFrame, weight: str | None = None) -> DataFrame:
    """Awards per map name: each award takes its match's mapid, then the map's name."""
    with_map = joins.lookup(awards, matches.select("match_id", "mapid"), "match_id", [F.col("mapid")], how="inner")
    named = joins.lookup(with_map, maps.select("mapid", "name"), "mapid", [F.col("name").alias("map_name")], how="inner")
    metric = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    return named.groupBy("map_name").agg(metric.alias("killing_sprees"))


def killing_spree_by_map(spark: SparkSession, root: str) -> DataFrame:
    """Killing Spree award rows per map name."""
    aw = killing_spree_awards(table(spark, root, "medals_matches_players"), table(spark, root, "medals"))
    return sprees_by_map(aw, table(spark, root, "match_records"), maps_lookup(spark, root))


def killing_spree_by_map_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Killing Spree medals per map name, summing each award row's count."""
    aw = killing_spree_awards(table(spark, root, "medals_matches_players"), table(spark, root, "medals"))
    return sprees_by_map(aw, table(spark, root, "match_records"), maps_lookup(spark, root), weight="count")


def playlist_map_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean player kills and distinct matches per (playlist_id, mapid)."""
    details = unique_details(table(spark, root, "match_details"), "player_total_kills")
    m = table(spark, root, "match_records").select("match_id", "playlist_id", "mapid")
    j = details.select("match_id", "player_total_kills").join(m, "match_id", "inner")
    return j.groupBy("playlist_id", "mapid").agg(
        F.avg("player_total_kills").alias("avg_kills"), F.count_distinct("match_id").alias("total_plays"))


def duration_seconds(iso: Column) -> Column:
    """Seconds of an ISO 8601 time duration such as ``PT1H2M16.61S``; NULL if unparsable."""
    ok = iso.rlike(r"^PT(\d+H)?(\d+M)?(\d+(\.\d+)?S)?$") & (iso != "PT")

    def part(pattern: str) -> Column:
        text = F.regexp_extract(iso, pattern, 1)
        return F.when(text != "", text.cast("double")).otherwise(F.lit(0.0))
    total = part(r"(\d+)H") * 3600 + part(r"(\d+)M") * 60 + part(r"(\d+(?:\.\d+)?)S")
    return F.when(ok, total)


def match_completion_by_playlist(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per playlist: matches, the share not over, and the approximate median duration.

    The median is ``percentile_approx`` (rank error at most 1/``accuracy`` of the group),
    whose buffers merge map-side, so a playlist holding most matches is never gathered
    into one task as raw values.
    """
    m = table(spark, root, "match_records").select("playlist_id", "is_match_over", "match_duration")
    secs = duration_seconds(F.col("match_duration"))
    return m.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("matches"),
        (F.count_if(~F.col("is_match_over")) / F.count(F.lit(1))).alias("not_over_share"),
        F.percentile_approx(secs, 0.5, accuracy).alias("median_duration_seconds"))


# ---------------------------------------------------------------- fan-out family

def per_match_details(details: DataFrame) -> DataFrame:
    """Per match: detail rows, sum and count of non-NULL kills."""
    return details.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("md_rows"),
        F.sum("player_total_kills").alias("md_kills"),
        F.count("player_total_kills").alias("md_kills_n"))


def per_match_medals(awards: DataFrame) -> DataFrame:
    """Per match: medal rows and medal rows with a non-NULL medal_id."""
    return awards.groupBy("match_id").agg(F.count(F.lit(1)).alias("mp_rows"),
                                          F.count("medal_id").alias("mp_medals"))


def fanout_weights(spark: SparkSession, root: str) -> DataFrame:
    """One row per match present in all three tables, with the sizes of its fan-out."""
    md = per_match_details(table(spark, root, "match_details"))
    mp = per_match_medals(table(spark, root, "medals_matches_players"))
    m = table(spark, root, "match_records").select("match_id", "playlist_id", "mapid")
    return md.join(mp, "match_id").join(m, "match_id")


def most_played_playlist_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the fan-out join per playlist_id."""
    w = fanout_weights(spark, root)
    return w.groupBy("playlist_id").agg(F.sum(F.col("md_rows") * F.col("mp_rows")).alias("times_played"))


def most_played_map_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the fan-out join per mapid."""
    w = fanout_weights(spark, root)
    return w.groupBy("mapid").agg(F.sum(F.col("md_rows") * F.col("mp_rows")).alias("times_played"))


def summary_fanout(weights: DataFrame) -> DataFrame:
    return weights.groupBy("playlist_id", "mapid").agg(
        F.try_divide(F.sum(F.col("md_kills") * F.col("mp_rows")),
                     F.sum(F.col("md_kills_n") * F.col("mp_rows"))).cast("double").alias("avg_kills"),
        F.sum(F.col("md_rows") * F.col("mp_rows")).alias("total_plays"))


def playlist_map_summary_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Mean kills and row count per (playlist_id, mapid) over the fan-out join."""
    return summary_fanout(fanout_weights(spark, root))


def avg_kills_per_player_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Mean detail kills over the fan-out, grouped by the medal row's gamertag.

    Each medal row pairs with all detail rows of its match, so it contributes that
    match's kill sum and kill count; medal rows are first counted per (match, player).
    """
    md = per_match_details(table(spark, root, "match_details"))
    mp = (table(spark, root, "medals_matches_players").groupBy("match_id", "player_gamertag")
          .agg(F.count(F.lit(1)).alias("n")))
    m = table(spark, root, "match_records").select("match_id")
    j = mp.join(md, "match_id").join(m, "match_id")
    return j.groupBy("player_gamertag").agg(
        F.try_divide(F.sum(F.col("md_kills") * F.col("n")), F.sum(F.col("md_kills_n") * F.col("n")))
        .cast("double").alias("avg_kills"))


def killing_spree_by_map_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Medal rows times detail rows per match, counted per map name (no medal filter)."""
    md = per_match_details(table(spark, root, "match_details"))
    mp = per_match_medals(table(spark, root, "medals_matches_players"))
    m = table(spark, root, "match_records").select("match_id", "mapid")
    per_match = md.join(mp, "match_id").join(m, "match_id")
    named = joins.lookup(per_match, maps_lookup(spark, root).select("mapid", "name"), "mapid",
                         [F.col("name").alias("map_name")], how="inner")
    return named.groupBy("map_name").agg(F.sum(F.col("md_rows") * F.col("mp_medals")).alias("killing_spree_count"))


# ---------------------------------------------------------------- bucketed tables and joins

BUCKETED = {
    "match_details_bucketed": "match_details",
    "matches_bucketed": "match_records",
    "medal_matches_players_bucketed": "medals_matches_players",
}
BUCKETS = 16


def write_bucketed(spark: SparkSession, root: str, path: str) -> dict[str, DataFrame]:
    """Write the three fact tables bucketed alike on match_id; return them read by name."""
    out = {}
    for name, source in BUCKETED.items():
        bucketed.write(table(spark, root, source), name, f"{path}/{name}", "match_id", BUCKETS)
        out[name] = spark.read.table(name)
    return out


def match_tables_bucketed_write(spark: SparkSession, root: str) -> DataFrame:
    """Write and register the three bucketed tables; report rows and buckets of each."""
    path = run_folder(spark, "match_tables_bucketed_write")
    tables = write_bucketed(spark, root, path)
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows",
                                                           F.lit(bucketed.bucket_count(spark, n)).cast("int").alias("buckets"))
             for n, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fanout_join(md: DataFrame, m: DataFrame, mp: DataFrame) -> DataFrame:
    """Details, matches and medal rows joined on match_id alone.

    The ``merge`` hints keep the joins sort-merge joins whatever the table sizes, so
    inputs bucketed alike on match_id are joined bucket by bucket with no exchange.
    """
    a, b, c = md.hint("merge").alias("md"), m.hint("merge").alias("m"), mp.hint("merge").alias("mp")
    j = a.join(b, F.col("md.match_id") == F.col("m.match_id")).join(c, F.col("md.match_id") == F.col("mp.match_id"))
    return j.select(F.col("md.match_id").alias("match_id"), F.col("md.player_gamertag").alias("md_player_gamertag"),
                    "md.player_total_kills", "m.playlist_id", "m.mapid",
                    F.col("mp.player_gamertag").alias("mp_player_gamertag"), "mp.medal_id",
                    F.col("mp.count").alias("medal_count"))


def match_fact_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The fan-out join read from tables bucketed on match_id, joined without a shuffle."""
    t = write_bucketed(spark, root, run_folder(spark, "match_fact_join_fanout"))
    return fanout_join(t["match_details_bucketed"], t["matches_bucketed"], t["medal_matches_players_bucketed"])


def match_fact_join(spark: SparkSession, root: str) -> DataFrame:
    """Each player's details joined to the match and to the medals that player earned in it."""
    md = table(spark, root, "match_details").alias("md")
    m = table(spark, root, "match_records").alias("m")
    mp = table(spark, root, "medals_matches_players").alias("mp")
    j = (md.join(mp, (F.col("md.match_id") == F.col("mp.match_id"))
                 & (F.col("md.player_gamertag") == F.col("mp.player_gamertag")))
         .join(m, F.col("md.match_id") == F.col("m.match_id")))
    return j.select(F.col("md.match_id").alias("match_id"), F.col("md.player_gamertag").alias("player_gamertag"),
                    "md.player_total_kills", "m.playlist_id", "m.mapid", "mp.medal_id",
                    F.col("mp.count").alias("medal_count"))


# ---------------------------------------------------------------- the match job

def leader(df: DataFrame, key: str, metric: str, question: str) -> DataFrame:
    """The row with the largest ``metric``; NULL keys never win, ties go to the smallest key."""
    best = df.filter(F.col(key).isNotNull() & F.col(metric).isNotNull()).orderBy(
        F.col(metric).desc(), F.col(key).asc()).limit(1)
    return best.select(F.lit(question).alias("question"), F.col(key).cast("string").alias("winner"),
                       F.col(metric).cast("double").alias("value"))


def match_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """The match job: automatic broadcast off, medals and maps broadcast explicitly, the
    facts bucketed on match_id into 16 buckets and joined without redistribution, and
    the four leaderboard questions answered. The answers are materialised while the
    settings hold, then returned as a small table read back from storage."""
    path = run_folder(spark, "match_analytics_job")
    with conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        t = write_bucketed(spark, root, path)
        md, m, mp = t["match_details_bucketed"], t["matches_bucketed"], t["medal_matches_players_bucketed"]
        medals, maps = table(spark, root, "medals"), maps_lookup(spark, root)
        ks_ids = medals.filter(F.col("name") == KILLING_SPREE).select("medal_id").distinct()
        # mp and m share their bucketing on match_id: a sort-merge join with no exchange.
        aw = mp.join(joins.fixed(ks_ids), "medal_id", "left_semi").distinct()
        with_map = (aw.hint("merge").alias("a").join(m.alias("m"), F.col("a.match_id") == F.col("m.match_id"))
                    .select("m.mapid"))
        named = with_map.join(joins.fixed(maps.select("mapid", F.col("name").alias("map_name"))), "mapid")
        sprees = named.groupBy("map_name").agg(F.count(F.lit(1)).alias("killing_sprees"))
        plays_pl = m.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("times_played"))
        plays_map = m.groupBy("mapid").agg(F.count(F.lit(1)).alias("times_played"))
        answers = (leader(kills_per_player(md), "player_gamertag", "avg_kills", "top_player_avg_kills")
                   .unionByName(leader(plays_pl, "playlist_id", "times_played", "top_playlist"))
                   .unionByName(leader(plays_map, "mapid", "times_played", "top_map"))
                   .unionByName(leader(sprees, "map_name", "killing_sprees", "top_killing_spree_map")))
        answers.write.mode("overwrite").parquet(f"{path}/answers")
    return spark.read.parquet(f"{path}/answers")


# ---------------------------------------------------------------- layout

def partition_sizes(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Rows and JSON characters of each of ``n`` hash partitions on playlist_id."""
    from dimfold.operators import layout
    return layout.partition_sizes(playlist_map_summary_fanout(spark, root).repartition(n, "playlist_id"), n)


def layout_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Bytes on disk of the fan-out summary per partition count and key, before and after
    sorting within partitions; ``best`` marks the smallest sorted layout."""
    from dimfold.operators import layout
    summary = playlist_map_summary_fanout(spark, root)
    return layout.layout_sweep(spark, summary, [4, 8, 16], ["playlist_id", "mapid"],
                               run_folder(spark, "layout_sweep"))

