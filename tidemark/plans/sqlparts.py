"""Shared pieces of the reference SQL (DuckDB dialect).

``EVENTS_CTE`` adds the UTC day and hour of usable times to ``web_events``;
the other constants are the metric filters of the jobs.
"""

USABLE = "(ts_ms >= -62135596800000 AND ts_ms < 253402300800000)"

EVENTS_CTE = f"""
WITH ev AS (
  SELECT *,
    CASE WHEN {USABLE} THEN CAST(epoch_ms(ts_ms) AS DATE) END AS day,
    CASE WHEN {USABLE} THEN CAST(hour(epoch_ms(ts_ms)) AS INTEGER) END AS hour
  FROM web_events
),
uev AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND day IS NOT NULL),
pev AS (SELECT * FROM ev WHERE page_url IS NOT NULL AND day IS NOT NULL)
"""

DAILY_CTE = (
    EVENTS_CTE
    + """,
daily AS (
  SELECT day, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv,
    (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration,
    count(*)::BIGINT AS total_events
  FROM uev GROUP BY day
)
"""
)

PAGES_CTE = (
    EVENTS_CTE
    + """,
pages AS (
  SELECT day, page_url, count(*)::BIGINT AS pv,
    (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration,
    count(DISTINCT user_id)::BIGINT AS unique_users
  FROM pev GROUP BY day, page_url
)
"""
)

HOURLY_CTE = (
    EVENTS_CTE
    + """,
hourly AS (
  SELECT day, hour, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv, count(*)::BIGINT AS total_events
  FROM uev GROUP BY day, hour
)
"""
)
