"""What users do over time: visits and where they come from, daily growth accounting, retention
by cohort, and the users behind signed-out hits.

Growth and retention start from each user's distinct active dates, so repeated and late hits
change nothing and a very active user counts for as many rows as there are dates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.operators.activity import not_null
from dimfold.operators.asof import last_known
from dimfold.operators.sessions import sessions
from dimfold.plans.web import web_events


def active_dates(events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date), without signed-out and undated hits."""
    return events.filter(not_null("user_id", "event_time")).select("user_id", F.to_date("event_time").alias("activity_date")).distinct()


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes without a hit; replayed hits count once."""
    return sessions(web_events(spark, root).filter(not_null("user_id", "event_time")).distinct(), "user_id", "event_time", "host", "url")


def user_growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, resurrected, churned and stale users of every date.

    Each active date of a user says what the user is on it, and where the next one does not
    follow, that the user churns the day after. Stale users are those seen so far less the
    others. So the work grows with active dates, not with users times dates.
    """
    dates = active_dates(web_events(spark, root))
    own = Window.partitionBy("user_id").orderBy("activity_date")
    day = F.col("activity_date")
    before, after = F.datediff(day, F.lag(day).over(own)), F.datediff(F.lead(day).over(own), day)
    kind = F.when(before.isNull(), "new_users").when(before == 1, "retained_users").otherwise("resurrected_users")
    leaves = F.when(after.isNull() | (after > 1), F.struct(F.date_add(day, 1).alias("activity_date"), F.lit("churned_users").alias("kind")))
    facts = dates.select(F.array_compact(F.array(F.struct(day, kind.alias("kind")), leaves)).alias("facts")).selectExpr("inline(facts)")
    kinds = ["new_users", "retained_users", "resurrected_users", "churned_users"]
    counted = facts.groupBy("activity_date").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    span = dates.agg(F.min(day).alias("a"), F.max(day).alias("b")).filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("activity_date"))
    daily = span.join(counted, "activity_date", "left").na.fill(0)
    # One row per date: the running sum fits one task whatever the number of users.
    seen = F.sum("new_users").over(Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("stale_users", seen - sum((F.col(k) for k in kinds), F.lit(0)))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users of each first date that come back a given number of days later."""
    lists = active_dates(web_events(spark, root)).groupBy("user_id").agg(F.collect_list("activity_date").alias("dates"))
    first = F.array_min("dates")
    returns = lists.select(first.alias("cohort_date"), F.explode(F.transform("dates", lambda d: F.datediff(d, first))).alias("days_since"))
    counted = returns.groupBy("cohort_date", "days_since").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counted.select("cohort_date", "days_since", size.alias("cohort_users"), "active_users")


def signed_out_hits_users(spark: SparkSession, root: str) -> DataFrame:
    """Every hit with the user it belongs to: its own, or the one last signed in on the device.

    Only signed-out hits are looked up; the others pass through without a shuffle.
    """
    events = web_events(spark, root)
    own = events.filter("user_id IS NOT NULL").withColumn("known_user_id", F.col("user_id"))
    return own.unionByName(last_known(events.filter("user_id IS NULL"), events.select("device_id", "event_time", "user_id"), "device_id", "event_time", "user_id", "known_user_id"))


def site(url: Column) -> Column:
    """The site a URL names, A to Z in lower case; NULL without one."""
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.nullif(F.translate(name, ascii_uppercase, ascii_lowercase), F.lit(""))


def visit_sources_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Visits, hits and visitors that each referring site brings to a host per month."""
    hits = web_events(spark, root).filter(not_null("user_id", "event_time")).distinct().withColumn("source", site(F.col("referrer")))
    visits = sessions(hits, "user_id", "event_time", "host", "url", landing=("host", "source"))
    return visits.groupBy(F.trunc("session_start", "month").alias("month"), "host", "source").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") == 1).alias("single_hit_visits"), F.count_distinct("user_id").alias("visitors"))


WEB_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS gap FROM e),
s AS (SELECT *, sum(gap) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits, count(DISTINCT host) AS hosts,
       min(url) FILTER (event_time = first) AS landing_url
FROM (SELECT *, min(event_time) OVER (PARTITION BY user_id, session) AS first FROM s) GROUP BY user_id, session"""

# Every user on every date from the user's first on.
USER_GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM a),
f AS (SELECT user_id, min(d) AS first FROM a GROUP BY user_id),
s AS (SELECT day, first, now.d IS NOT NULL AS active, prev.d IS NOT NULL AS was
      FROM days JOIN f ON first <= day LEFT JOIN a now ON now.user_id = f.user_id AND now.d = day LEFT JOIN a prev ON prev.user_id = f.user_id AND prev.d = day - 1)
SELECT day AS activity_date, count(*) FILTER (first = day) AS new_users, count(*) FILTER (active AND was) AS retained_users,
       count(*) FILTER (active AND NOT was AND first < day) AS resurrected_users, count(*) FILTER (was AND NOT active) AS churned_users,
       count(*) FILTER (NOT was AND NOT active) AS stale_users
FROM s GROUP BY day"""

USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(d) AS cohort_date FROM a GROUP BY user_id),
n AS (SELECT cohort_date, count(*) AS cohort_users FROM f GROUP BY cohort_date)
SELECT cohort_date, CAST(d - cohort_date AS INTEGER) AS days_since, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM a JOIN f USING (user_id) JOIN n USING (cohort_date) GROUP BY cohort_date, d"""

SIGNED_OUT_HITS_USERS_SQL = """
SELECT e.*, coalesce(e.user_id, s.last_user) AS known_user_id
FROM web_events e ASOF LEFT JOIN (
  SELECT device_id, event_time, min(user_id) AS last_user FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL) s
ON e.device_id = s.device_id AND e.event_time >= s.event_time"""

VISIT_SOURCES_MONTHLY_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, nullif(lower(regexp_extract(referrer, '^.*?://([^/?#]*)', 1, 's')), '') AS source,
        CASE WHEN event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS gap FROM e),
s AS (SELECT *, sum(gap) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM g),
v AS (SELECT *, count(*) OVER (PARTITION BY user_id, session) AS n FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id, session ORDER BY event_time, url, host NULLS LAST, source NULLS LAST) = 1)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, host, source, count(*) AS visits, CAST(sum(n) AS BIGINT) AS hits,
       count(*) FILTER (n = 1) AS single_hit_visits, count(DISTINCT user_id) AS visitors
FROM v GROUP BY ALL"""
