"""Traffic jobs over ``web_events``: daily, hourly and page tables and their reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ts_range_for_days
from tidemark.operators import traffic as T
from tidemark.operators.events import normalize_events
from tidemark.plans.sqlparts import DAILY_CTE, EVENTS_CTE, HOURLY_CTE, PAGES_CTE
from tidemark.sources.tables import read_web_events


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views, distinct visitors, mean dwell time and total events."""
    return T.daily_stats(read_web_events(spark, tables_dir))


DAILY_STATS_SQL = DAILY_CTE + "SELECT * FROM daily"


def hourly_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, distinct visitors and total events per clock hour."""
    return T.hourly_stats(read_web_events(spark, tables_dir))


HOURLY_STATS_SQL = HOURLY_CTE + "SELECT * FROM hourly"


def page_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct users and mean dwell time per page and day."""
    return T.page_stats(read_web_events(spark, tables_dir))


PAGE_STATS_SQL = PAGES_CTE + "SELECT * FROM pages"


def daily_stats_by_zone_job(spark: SparkSession, tables_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Daily stats bucketed by the local calendar day of ``tz``."""
    return T.daily_stats(read_web_events(spark, tables_dir), tz=tz)


DAILY_STATS_BY_ZONE_SQL = """
WITH uev AS (
  SELECT *, CAST(timezone('Asia/Shanghai', epoch_ms(ts_ms)::TIMESTAMPTZ) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL AND ts_ms >= -62135596800000 AND ts_ms < 253402300800000
)
SELECT day, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv,
  (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration,
  count(*)::BIGINT AS total_events
FROM uev GROUP BY day
"""


def daily_lookup_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01") -> DataFrame:
    """One day's daily stats row, or nothing.

    The day is pushed to the scan as a ``ts_ms`` range, so only that day's
    row groups are read.
    """
    d = _date(day)
    ev = read_web_events(spark, tables_dir).where(ts_range_for_days("ts_ms", d, d))
    return T.daily_stats(ev).where(F.col("day") == F.lit(d))


DAILY_LOOKUP_SQL = DAILY_CTE + "SELECT * FROM daily WHERE day = DATE '2025-04-01'"


def daily_range_job(spark: SparkSession, tables_dir: str, start: str = "2025-03-10", end: str = "2025-03-16") -> DataFrame:
    """Daily stats between two days, both inclusive, ascending; gaps stay gaps."""
    a, b = _date(start), _date(end)
    if a > b:
        return T.daily_stats(read_web_events(spark, tables_dir).where(F.lit(False)))
    ev = read_web_events(spark, tables_dir).where(ts_range_for_days("ts_ms", a, b))
    return T.daily_stats(ev).where(F.col("day").between(F.lit(a), F.lit(b))).orderBy("day")


DAILY_RANGE_SQL = DAILY_CTE + "SELECT * FROM daily WHERE day BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' ORDER BY day"


def top_pages_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """For every day the most viewed pages, ties by URL ascending."""
    return T.top_pages(read_web_events(spark, tables_dir), limit)


TOP_PAGES_SQL = (
    PAGES_CTE
    + """
SELECT day, rank, page_url, pv, avg_duration, unique_users FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY pv DESC, page_url ASC) AS INTEGER) AS rank FROM pages
) WHERE rank <= 10
"""
)


def page_detail_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01", url: str = "/home") -> DataFrame:
    """Stats of one exact page on one day, or nothing."""
    d = _date(day)
    ev = read_web_events(spark, tables_dir).where(ts_range_for_days("ts_ms", d, d) & (F.col("page_url") == F.lit(url)))
    return T.page_stats(ev).where(F.col("day") == F.lit(d))


PAGE_DETAIL_SQL = PAGES_CTE + "SELECT * FROM pages WHERE day = DATE '2025-04-01' AND page_url = '/home'"


def hourly_profile_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01") -> DataFrame:
    """One day's non-empty hours, ascending."""
    d = _date(day)
    ev = read_web_events(spark, tables_dir).where(ts_range_for_days("ts_ms", d, d))
    return T.hourly_stats(ev).where(F.col("day") == F.lit(d)).orderBy("hour")


HOURLY_PROFILE_SQL = HOURLY_CTE + "SELECT * FROM hourly WHERE day = DATE '2025-04-01' ORDER BY hour"


def event_normalize_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The eight event fields unchanged, with day and hour in ``tz``."""
    return normalize_events(read_web_events(spark, tables_dir), tz)


EVENT_NORMALIZE_SQL = (
    EVENTS_CTE
    + "SELECT user_id, event_type, page_url, referrer, ip_address, user_agent, ts_ms, duration_ms, day, hour FROM ev"
)


def page_path_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per day on normalised paths."""
    return T.page_path_stats(read_web_events(spark, tables_dir))


PAGE_PATH_STATS_SQL = (
    EVENTS_CTE
    + r""",
p1 AS (SELECT day, user_id, regexp_replace(page_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM pev),
p2 AS (SELECT day, user_id, regexp_replace(p, '^https?://[^/]*', '') AS p FROM p1),
p3 AS (SELECT day, user_id, regexp_replace(p, '[?#].*$', '', 's') AS p FROM p2),
p4 AS (SELECT day, user_id, CASE WHEN p = '/' THEN p ELSE regexp_replace(p, '/$', '') END AS p FROM p3),
p5 AS (SELECT day, user_id, translate(p, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS p FROM p4)
SELECT day, CASE WHEN p = '' THEN '/' ELSE p END AS path, count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS unique_users
FROM p5 GROUP BY 1, 2
"""
)


def top_referrers_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """For every day the referrers that sent the most events."""
    return T.top_referrers(read_web_events(spark, tables_dir), limit)


TOP_REFERRERS_SQL = (
    EVENTS_CTE
    + """,
r AS (
  SELECT day, referrer, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
  FROM ev WHERE day IS NOT NULL AND referrer IS NOT NULL AND referrer <> '' GROUP BY day, referrer
)
SELECT day, rank, referrer, events, users FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, referrer ASC) AS INTEGER) AS rank FROM r
) WHERE rank <= 10
"""
)


def user_agent_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per day and client software string."""
    return T.user_agent_breakdown(read_web_events(spark, tables_dir))


USER_AGENT_BREAKDOWN_SQL = (
    EVENTS_CTE
    + "SELECT day, user_agent, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users FROM uev GROUP BY day, user_agent"
)


def daily_event_type_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per day and event type."""
    return T.daily_event_type_mix(read_web_events(spark, tables_dir))


DAILY_EVENT_TYPE_MIX_SQL = (
    EVENTS_CTE
    + "SELECT day, event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users FROM uev GROUP BY day, event_type"
)


def weekly_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, distinct visitors and active days per calendar week."""
    return T.weekly_stats(read_web_events(spark, tables_dir))


WEEKLY_STATS_SQL = (
    EVENTS_CTE
    + """SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(*)::BIGINT AS pv,
  count(DISTINCT user_id)::BIGINT AS uv, count(DISTINCT day)::BIGINT AS active_days FROM uev GROUP BY 1"""
)


def monthly_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, distinct visitors and mean dwell time per calendar month."""
    return T.monthly_stats(read_web_events(spark, tables_dir))


MONTHLY_STATS_SQL = (
    EVENTS_CTE
    + """SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*)::BIGINT AS pv,
  count(DISTINCT user_id)::BIGINT AS uv,
  (sum(duration_ms) FILTER (WHERE duration_ms >= 0) // count(duration_ms) FILTER (WHERE duration_ms >= 0))::BIGINT AS avg_duration
FROM uev GROUP BY 1"""
)


def hourly_weekday_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic by weekday and hour of day over the whole period."""
    return T.hourly_weekday_heatmap(read_web_events(spark, tables_dir))


HOURLY_WEEKDAY_HEATMAP_SQL = (
    EVENTS_CTE
    + """SELECT CAST(isodow(day) AS INTEGER) AS weekday, hour, count(*)::BIGINT AS pv,
  count(DISTINCT user_id)::BIGINT AS uv, count(DISTINCT day)::BIGINT AS days FROM uev GROUP BY 1, 2"""
)


def page_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each page's views."""
    return T.page_trend(read_web_events(spark, tables_dir))


PAGE_TREND_SQL = (
    EVENTS_CTE
    + """,
p AS (SELECT day, page_url, count(*)::BIGINT AS pv FROM pev GROUP BY day, page_url)
SELECT a.day, a.page_url, a.pv, b.pv AS prev_pv, a.pv - b.pv AS change
FROM p a LEFT JOIN p b ON a.page_url = b.page_url AND b.day = a.day - 1
"""
)


def traffic_anomaly_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose page views stray far from the previous week."""
    return T.traffic_anomaly_days(read_web_events(spark, tables_dir))


TRAFFIC_ANOMALY_DAYS_SQL = (
    EVENTS_CTE
    + """,
d AS (SELECT day, count(*)::BIGINT AS pv FROM uev GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT cal.day, coalesce(d.pv, 0)::BIGINT AS pv FROM cal LEFT JOIN d USING (day)),
w AS (
  SELECT a.day, avg(b.pv) AS m, stddev_pop(b.pv) AS sd, count(b.pv) AS n
  FROM s a JOIN s b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day
)
SELECT s.day, s.pv,
  CASE WHEN w.n = 7 THEN w.m END AS mean_prev7,
  CASE WHEN w.n = 7 THEN w.sd END AS std_prev7,
  coalesce(w.n = 7 AND abs(s.pv - w.m) > 3 * w.sd, false) AS anomaly
FROM s LEFT JOIN w USING (day)
"""
)
