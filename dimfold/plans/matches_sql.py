"""Reference SQL (DuckDB dialect) for the match queries, over views named match_records,
match_details, medals_matches_players, medals and maps. Each constant states what the
matching function in ``plans.matches`` returns; the tests run both and compare rows."""

PLAYER_PERFORMANCE_SQL = """
SELECT match_id, player_gamertag, player_total_kills, player_total_headshots,
       player_total_weapon_damage, player_total_assists, player_total_deaths FROM match_details"""

MEDAL_CATALOG_SQL = "SELECT DISTINCT medal_id, classification, name, description FROM medals"

MATCH_DETAILS_DISTINCT_SQL = "SELECT DISTINCT * FROM match_details"

MEDAL_AWARD_KEY_CHECK_SQL = """
SELECT match_id, player_gamertag, medal_id, count(*) AS rows,
       count(DISTINCT coalesce(CAST("count" AS VARCHAR), 'null')) > 1 AS counts_differ
FROM medals_matches_players GROUP BY match_id, player_gamertag, medal_id HAVING count(*) > 1"""

MATCHES_WITHOUT_MAP_SQL = """
SELECT match_id, mapid FROM match_records m
WHERE mapid IS NULL OR NOT EXISTS (SELECT 1 FROM maps WHERE maps.mapid = m.mapid)"""

MEDAL_AWARDS_ORPHAN_PLAYERS_SQL = """
SELECT match_id, player_gamertag, medal_id, "count" AS medal_count FROM medals_matches_players a
WHERE NOT EXISTS (SELECT 1 FROM match_details d
                  WHERE d.match_id = a.match_id AND d.player_gamertag = a.player_gamertag)"""

MEDAL_AWARDS_ENRICHED_SQL = """
SELECT a.match_id, a.player_gamertag, a.medal_id, a."count" AS medal_count, m.classification, m.name
FROM medals_matches_players a JOIN (SELECT DISTINCT medal_id, classification, name FROM medals) m
  ON a.medal_id = m.medal_id"""

MEDALS_MAPS_BY_NAME_SQL = """
SELECT md.medal_id, md.classification, md.name, mp.mapid, mp.description AS map_description
FROM medals md JOIN maps mp ON md.name = mp.name"""

AVG_KILLS_PER_PLAYER_SQL = """
SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(DISTINCT match_id) AS games
FROM (SELECT DISTINCT * FROM match_details) GROUP BY player_gamertag"""

TOP_PLAYERS_BY_AVG_KILLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_kills DESC, player_gamertag) AS INTEGER) AS rank,
       player_gamertag, avg_kills
FROM (SELECT player_gamertag, avg(player_total_kills) AS avg_kills
      FROM (SELECT DISTINCT * FROM match_details) GROUP BY player_gamertag)
WHERE avg_kills IS NOT NULL ORDER BY avg_kills DESC, player_gamertag LIMIT 20"""

MOST_PLAYED_PLAYLIST_SQL = "SELECT playlist_id, count(*) AS times_played FROM match_records GROUP BY playlist_id"

MOST_PLAYED_MAP_SQL = "SELECT mapid, count(*) AS times_played FROM match_records GROUP BY mapid"

_SPREES = """
WITH aw AS (SELECT DISTINCT * FROM medals_matches_players
            WHERE medal_id IN (SELECT medal_id FROM medals WHERE name = 'Killing Spree'))
SELECT mp.name AS map_name, {metric} AS killing_sprees
FROM aw JOIN match_records m ON aw.match_id = m.match_id JOIN maps mp ON m.mapid = mp.mapid
GROUP BY mp.name"""

KILLING_SPREE_BY_MAP_SQL = _SPREES.format(metric="count(*)")
KILLING_SPREE_BY_MAP_WEIGHTED_SQL = _SPREES.format(metric='CAST(sum(aw."count") AS BIGINT)')

PLAYLIST_MAP_SUMMARY_SQL = """
SELECT m.playlist_id, m.mapid, avg(d.player_total_kills) AS avg_kills, count(DISTINCT d.match_id) AS total_plays
FROM (SELECT DISTINCT * FROM match_details) d JOIN match_records m ON d.match_id = m.match_id
GROUP BY m.playlist_id, m.mapid"""

_FANOUT = """
SELECT md.match_id, md.player_gamertag AS md_player_gamertag, md.player_total_kills, m.playlist_id, m.mapid,
       mp.player_gamertag AS mp_player_gamertag, mp.medal_id, mp."count" AS medal_count
FROM match_details md JOIN match_records m ON md.match_id = m.match_id
JOIN medals_matches_players mp ON md.match_id = mp.match_id"""

MATCH_FACT_JOIN_FANOUT_SQL = _FANOUT

MATCH_FACT_JOIN_SQL = """
SELECT md.match_id, md.player_gamertag, md.player_total_kills, m.playlist_id, m.mapid, mp.medal_id,
       mp."count" AS medal_count
FROM match_details md JOIN medals_matches_players mp
  ON md.match_id = mp.match_id AND md.player_gamertag = mp.player_gamertag
JOIN match_records m ON md.match_id = m.match_id"""

MOST_PLAYED_PLAYLIST_FANOUT_SQL = f"SELECT playlist_id, count(*) AS times_played FROM ({_FANOUT}) GROUP BY playlist_id"
MOST_PLAYED_MAP_FANOUT_SQL = f"SELECT mapid, count(*) AS times_played FROM ({_FANOUT}) GROUP BY mapid"
PLAYLIST_MAP_SUMMARY_FANOUT_SQL = f"""
SELECT playlist_id, mapid, avg(player_total_kills) AS avg_kills, count(*) AS total_plays
FROM ({_FANOUT}) GROUP BY playlist_id, mapid"""
AVG_KILLS_PER_PLAYER_FANOUT_SQL = f"""
SELECT mp_player_gamertag AS player_gamertag, avg(player_total_kills) AS avg_kills
FROM ({_FANOUT}) GROUP BY mp_player_gamertag"""

KILLING_SPREE_BY_MAP_FANOUT_SQL = """
SELECT maps.name AS map_name, count(mp.medal_id) AS killing_spree_count
FROM medals_matches_players mp JOIN match_details md ON mp.match_id = md.match_id
JOIN match_records m ON mp.match_id = m.match_id JOIN maps ON m.mapid = maps.mapid
GROUP BY maps.name"""

MATCH_TABLES_BUCKETED_WRITE_SQL = """
SELECT 'match_details_bucketed' AS table_name, count(*) AS rows, 16 AS buckets FROM match_details
UNION ALL SELECT 'matches_bucketed', count(*), 16 FROM match_records
UNION ALL SELECT 'medal_matches_players_bucketed', count(*), 16 FROM medals_matches_players"""

MATCH_ANALYTICS_JOB_SQL = """
WITH p AS (SELECT player_gamertag AS k, avg(player_total_kills) AS v
           FROM (SELECT DISTINCT * FROM match_details) GROUP BY 1),
pl AS (SELECT playlist_id AS k, count(*) AS v FROM match_records GROUP BY 1),
mm AS (SELECT mapid AS k, count(*) AS v FROM match_records GROUP BY 1),
ks AS (""" + KILLING_SPREE_BY_MAP_SQL.replace("map_name", "k").replace("killing_sprees", "v") + """)
SELECT * FROM (SELECT 'top_player_avg_kills' AS question, k AS winner, CAST(v AS DOUBLE) AS value FROM p
               WHERE k IS NOT NULL AND v IS NOT NULL ORDER BY v DESC, k LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_playlist', k, CAST(v AS DOUBLE) FROM pl WHERE k IS NOT NULL ORDER BY v DESC, k LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_map', k, CAST(v AS DOUBLE) FROM mm WHERE k IS NOT NULL ORDER BY v DESC, k LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_killing_spree_map', k, CAST(v AS DOUBLE) FROM ks WHERE k IS NOT NULL
                         ORDER BY v DESC, k LIMIT 1)"""
