"""Reference SQL (DuckDB dialect) for the actor queries, over a view named actor_films.

Each constant states what the matching function in ``plans.actors`` returns; the tests
run both and compare the rows.
"""

# Yearly rollup: distinct rows, films ordered by filmid, exact-decimal class.
_ROLLUP = """
r AS (
  SELECT actorid, year, min(actor) AS actor,
         list(struct_pack(film := film, votes := votes, rating := rating, filmid := filmid)
              ORDER BY filmid) AS films,
         sum(rating) AS s, count(rating) AS n,
         CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating
  FROM (SELECT DISTINCT * FROM actor_films) d GROUP BY actorid, year),
c AS (
  SELECT *, CASE WHEN n = 0 THEN NULL WHEN s > 8 * n THEN 'star' WHEN s > 7 * n THEN 'good'
                 WHEN s > 6 * n THEN 'average' ELSE 'bad' END AS quality_class
  FROM r)"""

# Snapshots 1970..{last}: one row per actor and year from the first film year.
_SNAPSHOTS = """
f AS (SELECT actorid, min(year) AS fy FROM c WHERE year <= {last} GROUP BY actorid),
spine AS (SELECT actorid, CAST(unnest(range(fy, {last} + 1)) AS INTEGER) AS current_year FROM f),
j AS (
  SELECT spine.actorid, spine.current_year, c.actor, c.films, c.quality_class AS qc,
         c.actorid IS NOT NULL AS is_active
  FROM spine LEFT JOIN c ON c.actorid = spine.actorid AND c.year = spine.current_year),
snap AS (
  SELECT actorid,
         first_value(actor) OVER w AS actor,
         current_year,
         flatten(list(films) OVER w) AS films,
         last_value(qc IGNORE NULLS) OVER w AS quality_class,
         is_active
  FROM j
  WINDOW w AS (PARTITION BY actorid ORDER BY current_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

_STREAKS = """
lagged AS (
  SELECT actorid, current_year, quality_class, is_active,
         CASE WHEN lag(current_year) OVER w IS NULL THEN 0
              WHEN quality_class IS NOT DISTINCT FROM lag(quality_class) OVER w
               AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w THEN 0
              ELSE 1 END AS change_indicator
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
streaks AS (
  SELECT *, sum(change_indicator) OVER (PARTITION BY actorid ORDER BY current_year
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id
  FROM lagged)"""

_RUNS = """
runs AS (
  SELECT actorid, is_active, quality_class, {as_of} AS current_year,
         min(current_year) AS start_date, max(current_year) AS end_date
  FROM streaks GROUP BY actorid, streak_id, is_active, quality_class)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ACTOR_FILMS_DISTINCT_SQL = "SELECT DISTINCT * FROM actor_films"

ACTOR_FILMS_KEY_CHECK_SQL = """
SELECT actorid, filmid, count(*) AS rows,
       count(DISTINCT struct_pack(a := actor, f := film, y := year, v := votes, r := rating)) AS distinct_rows
FROM actor_films GROUP BY actorid, filmid
HAVING count(*) > 1 OR actorid IS NULL OR filmid IS NULL"""

ACTOR_YEAR_ROLLUP_SQL = _with(_ROLLUP) + """
SELECT actorid, year, actor, films, avg_rating, quality_class FROM c"""

ACTORS_CUMULATIVE_BACKFILL_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021)) + """
SELECT actorid, actor, current_year, films, quality_class, is_active FROM snap"""

ACTORS_CUMULATIVE_STEP_SQL = ACTORS_CUMULATIVE_BACKFILL_SQL + " WHERE current_year = 2021"

ACTOR_CHANGE_STREAKS_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021), _STREAKS) + """
SELECT actorid, current_year, quality_class, is_active, change_indicator, streak_id FROM streaks"""

ACTORS_SCD_BACKFILL_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021), _STREAKS, _RUNS.format(as_of=2021)) + """
SELECT actorid, is_active, quality_class, current_year, start_date, end_date FROM runs"""

ACTORS_SCD_INCREMENTAL_SQL = ACTORS_SCD_BACKFILL_SQL

ACTORS_SCD_CLASSIFY_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021), _STREAKS, _RUNS.format(as_of=2021)) + """
SELECT actorid,
       CASE WHEN end_date < 2020 THEN 'historical'
            WHEN start_date = 2021 AND EXISTS (SELECT 1 FROM runs p WHERE p.actorid = runs.actorid
                                                 AND p.start_date < 2021) THEN 'changed'
            WHEN start_date = 2021 THEN 'new'
            WHEN end_date = 2021 THEN 'unchanged'
            ELSE 'changed' END AS record_type,
       quality_class, is_active, start_date, end_date
FROM runs"""

ACTOR_STATE_AS_OF_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021), _STREAKS, _RUNS.format(as_of=2021)) + """
SELECT actorid, quality_class, is_active, start_date FROM runs WHERE start_date <= 2015 AND end_date >= 2015"""

ACTOR_CLASS_DISTRIBUTION_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021)) + """
SELECT quality_class, is_active, count(*) AS actors FROM snap WHERE current_year = 2021
GROUP BY quality_class, is_active"""

ACTOR_CLASS_DOMAIN_CHECK_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021)) + """
SELECT quality_class, count(*) AS rows,
       CASE WHEN quality_class IS NULL THEN NULL
            ELSE quality_class IN ('star', 'good', 'average', 'bad') END AS in_domain
FROM snap GROUP BY quality_class"""

ACTOR_SNAPSHOT_FILMS_UNNEST_SQL = _with(_ROLLUP, _SNAPSHOTS.format(last=2021)) + """,
e AS (SELECT actorid, unnest(films) AS f, unnest(range(1, len(films) + 1)) AS position
      FROM snap WHERE current_year = 2021)
SELECT actorid, CAST(position AS INTEGER) AS position, f.film AS film, f.votes AS votes,
       f.rating AS rating, f.filmid AS filmid FROM e"""

ACTOR_DIMENSION_YEARLY_LOAD_SQL = ACTORS_SCD_BACKFILL_SQL

ACTOR_FILMS_RATING_BANDS_SQL = """
SELECT year, CASE WHEN rating IS NULL THEN NULL WHEN rating > 8 THEN 'star' WHEN rating > 7 THEN 'good'
                  WHEN rating > 6 THEN 'average' ELSE 'bad' END AS rating_band,
       count(DISTINCT filmid) AS films
FROM (SELECT DISTINCT filmid, year, rating FROM actor_films) GROUP BY 1, 2"""

# The snapshots as they were stored without the year 2010, against those of all credits.
ACTORS_LATE_YEAR_RESTATEMENT_SQL = f"""
SELECT n.actorid, n.current_year, o.quality_class AS old_quality_class, n.quality_class AS new_quality_class,
       o.is_active AS old_is_active, n.is_active AS new_is_active,
       CAST(len(n.films) - coalesce(len(o.films), 0) AS INTEGER) AS films_added
FROM ({ACTORS_CUMULATIVE_BACKFILL_SQL}) n
LEFT JOIN ({ACTORS_CUMULATIVE_BACKFILL_SQL.replace("FROM actor_films", "FROM (SELECT * FROM actor_films WHERE year <> 2010)")}) o
  ON o.actorid = n.actorid AND o.current_year = n.current_year
WHERE o.actorid IS NULL OR o.films IS DISTINCT FROM n.films OR o.actor <> n.actor
   OR o.quality_class IS DISTINCT FROM n.quality_class OR o.is_active <> n.is_active"""

# The class comes from the snapshot of the year before, not from the history.
FILM_CREDITS_PRIOR_CLASS_SQL = f"""
SELECT DISTINCT a.actorid, a.filmid, a.year, a.rating, s.quality_class AS prior_quality_class, s.is_active AS prior_is_active
FROM actor_films a LEFT JOIN ({ACTORS_CUMULATIVE_BACKFILL_SQL}) s ON s.actorid = a.actorid AND s.current_year = a.year - 1"""
