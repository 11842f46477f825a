"""Reference SQL (DuckDB dialect) for the web activity queries, over views named
web_events and devices. Each constant states what the matching function in
``plans.web`` returns; the tests run both and compare the rows."""

_JAN_HITS = """
jan AS (
  SELECT user_id, device_id, browser_type, CAST(event_time AS DATE) AS d FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND browser_type IS NOT NULL
    AND event_time IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')"""

_LISTS = _JAN_HITS + """,
lists AS (SELECT user_id, device_id, browser_type, list_sort(list_distinct(list(d))) AS dates
          FROM jan GROUP BY user_id, device_id, browser_type)"""

_MAPS = _LISTS + """,
maps AS (SELECT user_id, device_id,
                map_from_entries(list({'k': browser_type, 'v': dates} ORDER BY browser_type)) AS device_activity_datelist,
                list_sort(list_distinct(flatten(list(dates)))) AS ds
         FROM lists GROUP BY user_id, device_id)"""

DEVICE_DATELIST_SQL = "WITH" + _LISTS + " SELECT * FROM lists"

DEVICE_ACTIVITY_MAP_SQL = "WITH" + _MAPS + " SELECT user_id, device_id, device_activity_datelist FROM maps"

DEVICE_DATELIST_INT_SQL = "WITH" + _MAPS + """
SELECT user_id, device_id,
       list_transform(ds, lambda x: CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER)) AS datelist_int
FROM maps"""

USER_DEVICES_CUMULATED_LOAD_SQL = "WITH" + _MAPS + """
SELECT user_id, device_id, device_activity_datelist,
       list_transform(ds, lambda x: CAST(year(x) * 10000 + month(x) * 100 + day(x) AS INTEGER)) AS datelist_int
FROM maps"""

DEVICE_ACTIVITY_MERGE_SQL = DEVICE_ACTIVITY_MAP_SQL

DEVICE_DATELIST_BITMASK_SQL = "WITH" + _LISTS + """
SELECT user_id, device_id, browser_type,
       CAST(list_reduce(list_transform(list_filter(dates, lambda x: DATE '2023-01-31' - x BETWEEN 0 AND 31),
                                       lambda x: CAST(1 AS BIGINT) << CAST(DATE '2023-01-31' - x AS BIGINT)),
                        lambda a, b: a | b) AS BIGINT) AS activity_bits
FROM lists"""

DEVICE_ACTIVE_DAYS_SQL = "WITH" + _LISTS + """
SELECT user_id, device_id, browser_type,
       CAST(len(list_filter(dates, lambda x: DATE '2023-01-31' - x BETWEEN 0 AND 6)) AS INTEGER) AS active_days_7,
       CAST(len(list_filter(dates, lambda x: DATE '2023-01-31' - x BETWEEN 0 AND 27)) AS INTEGER) AS active_days_28,
       len(list_filter(dates, lambda x: DATE '2023-01-31' - x BETWEEN 0 AND 6)) > 0 AS is_weekly_active,
       len(list_filter(dates, lambda x: DATE '2023-01-31' - x BETWEEN 0 AND 27)) > 0 AS is_monthly_active
FROM lists"""

DEVICE_ACTIVITY_JSON_EXPORT_SQL = "WITH" + _MAPS + """
SELECT user_id, device_id, CAST(to_json(device_activity_datelist) AS VARCHAR) AS activity_json FROM maps"""

DEVICE_ACTIVITY_JSON_PARSE_SQL = "WITH" + _LISTS + """
SELECT user_id, device_id, browser_type, unnest(dates) AS activity_date, 'array' AS value_kind FROM lists"""

DEVICE_ACTIVITY_INSERT_IGNORE_SQL = """
WITH h AS (
  SELECT user_id, device_id, browser_type, CAST(event_time AS DATE) AS d FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND browser_type IS NOT NULL AND event_time IS NOT NULL),
part AS (
  SELECT 's' AS side, user_id, device_id, browser_type, list_sort(list_distinct(list(d))) AS dates FROM h
  WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-20' GROUP BY user_id, device_id, browser_type
  UNION ALL
  SELECT 'b', user_id, device_id, browser_type, list_sort(list_distinct(list(d))) FROM h
  WHERE d BETWEEN DATE '2023-01-15' AND DATE '2023-01-31' GROUP BY user_id, device_id, browser_type),
m AS (SELECT side, user_id, device_id,
             map_from_entries(list({'k': browser_type, 'v': dates} ORDER BY browser_type)) AS device_activity_datelist
      FROM part GROUP BY side, user_id, device_id)
SELECT user_id, device_id, device_activity_datelist FROM m WHERE side = 's'
UNION ALL
SELECT user_id, device_id, device_activity_datelist FROM m b WHERE side = 'b'
  AND NOT EXISTS (SELECT 1 FROM m s WHERE s.side = 's' AND s.user_id = b.user_id AND s.device_id = b.device_id)"""

WEB_EVENTS_DEVICE_ENRICH_SQL = """
SELECT e.*, d.browser_type AS device_browser_type, d.os_type, d.device_type
FROM web_events e LEFT JOIN devices d ON e.device_id = d.device_id"""

WEB_EVENTS_DISTINCT_SQL = "SELECT DISTINCT * FROM web_events"

WEB_EVENTS_NULL_PROFILE_SQL = """
SELECT column_name, (SELECT count(*) FROM web_events) AS rows, nulls FROM (
  SELECT 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS nulls FROM web_events UNION ALL
  SELECT 'referrer', count(*) FILTER (WHERE referrer IS NULL) FROM web_events UNION ALL
  SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM web_events UNION ALL
  SELECT 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM web_events UNION ALL
  SELECT 'browser_type', count(*) FILTER (WHERE browser_type IS NULL) FROM web_events UNION ALL
  SELECT 'host', count(*) FILTER (WHERE host IS NULL) FROM web_events UNION ALL
  SELECT 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM web_events UNION ALL
  SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM web_events)"""

HOST_DATELIST_SQL = """
SELECT host, list_sort(list_distinct(list(CAST(event_time AS DATE)))) AS host_activity_datelist
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY host"""

HOSTS_CUMULATED_INCREMENTAL_SQL = HOST_DATELIST_SQL
HOSTS_CUMULATED_DAILY_LOAD_SQL = HOST_DATELIST_SQL

_DAILY = """
daily AS (
  SELECT host, CAST(event_time AS DATE) AS activity_date, count(*) AS hits, count(DISTINCT user_id) AS visitors
  FROM web_events WHERE event_time IS NOT NULL AND host IS NOT NULL AND user_id IS NOT NULL
  GROUP BY host, CAST(event_time AS DATE))"""

HOST_DAILY_METRICS_SQL = "WITH" + _DAILY + " SELECT * FROM daily"

_REDUCED = _DAILY + """,
keys AS (SELECT DISTINCT CAST(date_trunc('month', activity_date) AS DATE) AS month, host FROM daily),
slots AS (SELECT month, host, unnest(range(1, day(last_day(month)) + 1)) AS i FROM keys),
filled AS (
  SELECT s.month, s.host, s.i, coalesce(d.hits, 0) AS hits, coalesce(d.visitors, 0) AS visitors
  FROM slots s LEFT JOIN daily d ON d.host = s.host AND d.activity_date = s.month + CAST(s.i - 1 AS INTEGER)),
reduced AS (
  SELECT month, host, list(CAST(hits AS BIGINT) ORDER BY i) AS hit_array,
         list(CAST(visitors AS BIGINT) ORDER BY i) AS unique_visitors_array
  FROM filled GROUP BY month, host)"""

HOST_ACTIVITY_REDUCED_SQL = "WITH" + _REDUCED + " SELECT * FROM reduced"
HOST_ACTIVITY_REDUCED_DAILY_LOAD_SQL = HOST_ACTIVITY_REDUCED_SQL

HOST_ACTIVITY_REDUCED_ADDITIVE_SQL = "WITH" + _REDUCED + """
SELECT month, host,
       CASE WHEN month = DATE '2023-01-01' THEN list_transform(hit_array, lambda x, i: CASE WHEN i = 15 THEN 2 * x ELSE x END)
            ELSE hit_array END AS hit_array,
       CASE WHEN month = DATE '2023-01-01'
            THEN list_transform(unique_visitors_array, lambda x, i: CASE WHEN i = 15 THEN 2 * x ELSE x END)
            ELSE unique_visitors_array END AS unique_visitors_array
FROM reduced"""

HOST_ACTIVITY_REDUCED_PADDED_SQL = "WITH" + _REDUCED + """
SELECT month, host,
       list_concat(hit_array, list_transform(range(len(hit_array), 31), lambda x: CAST(NULL AS BIGINT))) AS hit_array,
       list_concat(unique_visitors_array,
                   list_transform(range(len(unique_visitors_array), 31), lambda x: CAST(NULL AS BIGINT))) AS unique_visitors_array
FROM reduced"""

HOST_REDUCED_UNNEST_SQL = "WITH" + _REDUCED + """
SELECT host, CAST(month + CAST(i - 1 AS INTEGER) AS DATE) AS activity_date, hits, visitors FROM filled"""

HOST_MONTHLY_TOTALS_SQL = "WITH" + _REDUCED + """
SELECT month, host, CAST(list_sum(hit_array) AS BIGINT) AS hits,
       CAST(len(list_filter(hit_array, lambda x: x > 0)) AS INTEGER) AS active_days,
       list_max(unique_visitors_array) AS peak_daily_visitors
FROM reduced"""

TOP_HOSTS_BY_MONTHLY_HITS_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, host, hits FROM (
  SELECT month, host, hits, row_number() OVER (PARTITION BY month ORDER BY hits DESC, host ASC) AS rank FROM (
    SELECT CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month, host, count(*) AS hits
    FROM web_events WHERE event_time IS NOT NULL AND host IS NOT NULL AND user_id IS NOT NULL
    GROUP BY 1, 2))
WHERE rank <= 10"""

DEVICE_BROWSER_MISMATCH_SQL = """
SELECT d.device_type, count(*) AS hits,
       count(*) FILTER (WHERE e.browser_type <> d.browser_type) AS mismatched_hits
FROM web_events e JOIN devices d ON e.device_id = d.device_id
WHERE e.browser_type IS NOT NULL GROUP BY d.device_type"""

HOST_MONTHLY_VISITORS_SQL = """
SELECT CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month, host, count(*) AS hits,
       count(DISTINCT user_id) AS visitors
FROM web_events WHERE event_time IS NOT NULL AND host IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2"""
