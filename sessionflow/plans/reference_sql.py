"""Reference SQL (DuckDB dialect) for the jobs whose result SQL states exactly.

Each constant is a query over the input tables registered as views under their names
(``session_archive``, ``delivery_reports``, ``session_messages``, ``geo_points``). The
tests run them in DuckDB and compare with the Spark jobs. Times are UTC: a parsed
``timestamp`` text is a naive UTC TIMESTAMP here.
"""

from __future__ import annotations

# UTC instant of the archive's timestamp text; other text gives null.
_EVENT_TIME = (
    "CASE WHEN timestamp LIKE '%+0000' THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S+0000') END"
)

_TIMED = f"(SELECT *, {_EVENT_TIME} AS event_time FROM session_archive)"

BREAKDOWN_BY_COUNTRY = """
SELECT country, count(*) AS sessions, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS acceptance_rate
FROM session_archive GROUP BY country
"""

BREAKDOWN_BY_DEVICE = BREAKDOWN_BY_COUNTRY.replace("country", "device_type")

BREAKDOWN_BY_COUNTRY_DEVICE = """
SELECT country, device_type, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS acceptance_rate
FROM session_archive GROUP BY country, device_type
"""

BREAKDOWN_ROLLUP_COUNTRY_DEVICE = """
SELECT CASE grouping(country, device_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       country, device_type, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS acceptance_rate
FROM session_archive GROUP BY ROLLUP (country, device_type)
"""

BREAKDOWN_CUBE_STATUS_DEVICE = """
SELECT grouping(status, device_type) AS level, status, device_type, count(*) AS sessions
FROM session_archive GROUP BY CUBE (status, device_type)
"""

TIMESERIES_MINUTE = f"""
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS acceptance_rate
FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1
"""

TIMESERIES_HOURLY_COUNTRY = f"""
SELECT date_trunc('hour', event_time) AS hour_start, country, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS acceptance_rate
FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TIMESERIES_DAILY_STATUS = f"""
SELECT CAST(event_time AS DATE) AS event_date, status, count(*) AS sessions,
       count(DISTINCT user_id) AS users
FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SESSIONS_PER_USER = f"""
SELECT user_id, count(*) AS sessions, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT country) AS countries, count(DISTINCT device_type) AS devices
FROM {_TIMED} WHERE user_id IS NOT NULL GROUP BY user_id
"""

DEVICE_SHARE_WITHIN_COUNTRY = """
WITH p AS (SELECT country, device_type, count(*) AS sessions FROM session_archive GROUP BY 1, 2)
SELECT country, device_type, sessions,
       sum(sessions) OVER (PARTITION BY country)::BIGINT AS country_sessions,
       sessions / sum(sessions) OVER (PARTITION BY country) AS share
FROM p
"""

ACCEPTANCE_RATE_HOURLY_CHANGE = f"""
WITH h AS (
  SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS sessions,
         (count(*) FILTER (WHERE status = 'accepted'))::DOUBLE / count(*) AS rate
  FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1)
SELECT hour_start, sessions, rate, lag(rate) OVER (ORDER BY hour_start) AS prev_rate,
       rate - lag(rate) OVER (ORDER BY hour_start) AS change
FROM h
"""

CUMULATIVE_DAILY_SESSIONS = f"""
WITH d AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS sessions
           FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1)
SELECT event_date, sessions, sum(sessions) OVER (ORDER BY event_date)::BIGINT AS running_sessions FROM d
"""

TOP_COUNTRIES_PER_DAY = f"""
WITH c AS (SELECT CAST(event_time AS DATE) AS event_date, country, count(*) AS sessions
           FROM {_TIMED} WHERE event_time IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY sessions DESC, country) AS rank FROM c)
SELECT event_date, rank::INTEGER AS rank, country, sessions FROM r WHERE rank <= 3
"""

TOP_COUNTRIES = """
WITH c AS (SELECT country, count(*) AS sessions FROM session_archive WHERE country IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, country, sessions
FROM (SELECT *, row_number() OVER (ORDER BY sessions DESC, country) AS rank FROM c) WHERE rank <= 5
"""

TOP_DEVICES = """
WITH c AS (SELECT device_type, count(*) AS sessions FROM session_archive WHERE device_type IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, device_type, sessions
FROM (SELECT *, row_number() OVER (ORDER BY sessions DESC, device_type) AS rank FROM c) WHERE rank <= 3
"""

BUSIEST_MINUTES = f"""
WITH c AS (SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS sessions
           FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, minute_start, sessions
FROM (SELECT *, row_number() OVER (ORDER BY sessions DESC, minute_start) AS rank FROM c) WHERE rank <= 10
"""

MINUTE_TRAFFIC_HISTOGRAM = f"""
WITH c AS (SELECT date_trunc('minute', event_time) AS m, count(*) AS n
           FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1)
SELECT (n - n % 5) AS bin_low, (n - n % 5) + 5 AS bin_high, count(*) AS minutes FROM c GROUP BY 1
"""

ARCHIVE_LABEL_AUDIT = """
WITH e AS (SELECT country, status,
                  CASE WHEN contains(country, 'Greece') THEN 'accepted' ELSE 'rejected' END AS expected
           FROM session_archive)
SELECT country, status, expected, count(*) AS rows FROM e
WHERE status IS NULL OR status <> expected GROUP BY 1, 2, 3
"""

DISTINCT_USERS_EXACT_BY_COUNTRY = """
SELECT country, count(DISTINCT user_id) AS users, count(*) AS rows FROM session_archive GROUP BY country
"""

CLASSIFY_STATUS = """
SELECT session_id, country,
       CASE WHEN contains(country, 'Greece') THEN 'accepted' ELSE 'rejected' END AS status
FROM session_archive
"""

ARCHIVE_DEDUP_COMPACTION = """
SELECT DISTINCT session_id, user_id, device_type, latitude, longitude, timestamp, country, country_code, status
FROM session_archive
"""

DELIVERY_SUCCESS_BY_MINUTE = """
SELECT date_trunc('minute', reported_at AT TIME ZONE 'UTC') AS minute_start,
       count(*) FILTER (WHERE error IS NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       (count(*) FILTER (WHERE error IS NULL))::DOUBLE / count(*) AS success_rate
FROM delivery_reports GROUP BY 1
"""

DELIVERY_ERROR_BREAKDOWN = """
SELECT error, producer_id, count(*) AS failures,
       min(reported_at AT TIME ZONE 'UTC') AS first_at, max(reported_at AT TIME ZONE 'UTC') AS last_at
FROM delivery_reports WHERE error IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_RECONCILIATION = """
WITH d AS (SELECT msg_offset, min(reported_at AT TIME ZONE 'UTC') AS reported_at FROM delivery_reports
           WHERE error IS NULL AND msg_offset IS NOT NULL GROUP BY 1),
     t AS (SELECT msg_offset, min(msg_time AT TIME ZONE 'UTC') AS msg_time FROM session_messages
           WHERE msg_offset IS NOT NULL GROUP BY 1)
SELECT t.msg_offset, 'no_report' AS issue, t.msg_time, NULL::TIMESTAMP AS reported_at
FROM t ANTI JOIN d USING (msg_offset)
UNION ALL
SELECT d.msg_offset, 'missing_message' AS issue, NULL::TIMESTAMP AS msg_time, d.reported_at
FROM d ANTI JOIN t USING (msg_offset)
"""

GEO_KEY_DUPLICATES = """
SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, count(*) AS rows, list_sort(list(place_id)) AS place_ids,
       count(DISTINCT country) AS countries,
       count(DISTINCT country) > 1 OR count(DISTINCT country_code) > 1 AS conflict
FROM geo_points WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat + 0.0, lon + 0.0 HAVING count(*) >= 2
"""


DAILY_NEW_RETURNING_USERS = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS event_date
           FROM {_TIMED} WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(event_date) AS first_date FROM d GROUP BY user_id)
SELECT event_date, count(*) AS users,
       count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) FILTER (WHERE event_date > first_date) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY event_date
"""

PRODUCER_FAILURE_RATE = """
SELECT producer_id, count(*) AS reports, count(*) FILTER (WHERE error IS NOT NULL) AS failures,
       min(reported_at AT TIME ZONE 'UTC') AS first_at, max(reported_at AT TIME ZONE 'UTC') AS last_at,
       (count(*) FILTER (WHERE error IS NOT NULL))::DOUBLE / count(*) AS failure_rate
FROM delivery_reports GROUP BY producer_id
"""


UNKNOWN_SHARE_HOURLY = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS sessions,
       count(*) FILTER (WHERE country = 'Unknown') AS unknown,
       (count(*) FILTER (WHERE country = 'Unknown'))::DOUBLE / count(*) AS unknown_share
FROM {_TIMED} WHERE event_time IS NOT NULL GROUP BY 1
"""


# NaN is found by its text: a Parquet column's statistics leave NaN out, and DuckDB trusts them
# when it drops tests that seem to hold for the whole column.
IMPOSSIBLE_TRAVEL = f"""
WITH s AS (SELECT DISTINCT user_id, event_time, session_id, latitude, longitude FROM {_TIMED}
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL
             AND CAST(latitude AS VARCHAR) <> 'nan' AND latitude BETWEEN -90 AND 90
             AND CAST(longitude AS VARCHAR) <> 'nan' AND longitude BETWEEN -180 AND 180),
p AS (SELECT *, lag(session_id) OVER w AS previous_session_id, lag(event_time) OVER w AS previous_time,
             lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY event_time, session_id NULLS FIRST, latitude, longitude)),
d AS (SELECT *, 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(latitude - lat) / 2), 2)
             + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km
      FROM p WHERE previous_time IS NOT NULL)
SELECT user_id, previous_session_id, session_id, previous_time, event_time, distance_km FROM d
WHERE distance_km > 100 AND distance_km > 1000 * (epoch_us(event_time) - epoch_us(previous_time)) / 3.6e9
"""

USER_RETENTION_COHORTS = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
           FROM {_TIMED} WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, count(*) AS users, count(*) / any_value(size)
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY 1, 2
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "breakdown_by_country": BREAKDOWN_BY_COUNTRY,
        "breakdown_by_device": BREAKDOWN_BY_DEVICE,
        "breakdown_by_country_device": BREAKDOWN_BY_COUNTRY_DEVICE,
        "breakdown_rollup_country_device": BREAKDOWN_ROLLUP_COUNTRY_DEVICE,
        "breakdown_cube_status_device": BREAKDOWN_CUBE_STATUS_DEVICE,
        "timeseries_minute": TIMESERIES_MINUTE,
        "timeseries_hourly_country": TIMESERIES_HOURLY_COUNTRY,
        "timeseries_daily_status": TIMESERIES_DAILY_STATUS,
        "sessions_per_user": SESSIONS_PER_USER,
        "device_share_within_country": DEVICE_SHARE_WITHIN_COUNTRY,
        "acceptance_rate_hourly_change": ACCEPTANCE_RATE_HOURLY_CHANGE,
        "cumulative_daily_sessions": CUMULATIVE_DAILY_SESSIONS,
        "top_countries_per_day": TOP_COUNTRIES_PER_DAY,
        "top_countries": TOP_COUNTRIES,
        "top_devices": TOP_DEVICES,
        "busiest_minutes": BUSIEST_MINUTES,
        "minute_traffic_histogram": MINUTE_TRAFFIC_HISTOGRAM,
        "archive_label_audit": ARCHIVE_LABEL_AUDIT,
        "distinct_users_exact_by_country": DISTINCT_USERS_EXACT_BY_COUNTRY,
        "classify_status": CLASSIFY_STATUS,
        "archive_dedup_compaction": ARCHIVE_DEDUP_COMPACTION,
        "delivery_success_by_minute": DELIVERY_SUCCESS_BY_MINUTE,
        "delivery_error_breakdown": DELIVERY_ERROR_BREAKDOWN,
        "delivery_reconciliation": DELIVERY_RECONCILIATION,
        "geo_key_duplicates": GEO_KEY_DUPLICATES,
        "daily_new_returning_users": DAILY_NEW_RETURNING_USERS,
        "producer_failure_rate": PRODUCER_FAILURE_RATE,
        "unknown_share_hourly": UNKNOWN_SHARE_HOURLY,
        "impossible_travel": IMPOSSIBLE_TRAVEL,
        "user_retention_cohorts": USER_RETENTION_COHORTS,
    }
