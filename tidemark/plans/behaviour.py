"""Jobs on user behaviour: funnels, retention, sessions and user profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ts_range_for_days
from tidemark.operators import funnel as FN
from tidemark.operators import retention as R
from tidemark.operators import sessions as S
from tidemark.operators import users as U
from tidemark.plans.sqlparts import EVENTS_CTE
from tidemark.sources.tables import read_web_events


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# Funnel step of a row in SQL: deepest of '/home', '/products', '/cart', '/checkout'.
_STEP_SQL = """CASE WHEN contains(page_url, '/checkout') THEN 3 WHEN contains(page_url, '/cart') THEN 2
  WHEN contains(page_url, '/products') THEN 1 WHEN contains(page_url, '/home') THEN 0 END"""

_FUNNEL_CTE = (
    EVENTS_CTE
    + f""",
cls AS (SELECT user_id, page_url, ts_ms, day, CAST({_STEP_SQL} AS INTEGER) AS step FROM uev WHERE page_url IS NOT NULL),
kept AS (SELECT * FROM cls WHERE step IS NOT NULL),
depth AS (SELECT day, user_id, max(step) AS depth FROM kept GROUP BY day, user_id),
steps AS (SELECT * FROM (VALUES (0, '/home'), (1, '/products'), (2, '/cart'), (3, '/checkout')) t(step, url)),
funnel AS (
  SELECT d.day, CAST(s.step AS INTEGER) AS step, s.url, count(*)::BIGINT AS users
  FROM depth d JOIN steps s ON s.step <= d.depth GROUP BY d.day, s.step, s.url
),
conv AS (
  SELECT day, step, url, users,
    CASE WHEN lag(users) OVER (PARTITION BY day ORDER BY step) IS NULL THEN 100.0
      ELSE floor(users::DOUBLE / lag(users) OVER (PARTITION BY day ORDER BY step) * 100 * 100 + 0.5) / 100 END AS rate
  FROM funnel
)
"""
)


def funnel_step_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event tagged with the deepest funnel step its page contains."""
    return FN.classify_funnel_steps(read_web_events(spark, tables_dir))


FUNNEL_STEP_CLASSIFY_SQL = _FUNNEL_CTE + "SELECT user_id, page_url, ts_ms, day, step FROM kept"


def funnel_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest funnel step of each user on each day."""
    return FN.funnel_depth(read_web_events(spark, tables_dir))


FUNNEL_DEPTH_SQL = _FUNNEL_CTE + "SELECT day, user_id, CAST(depth AS INTEGER) AS depth FROM depth"


def funnel_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day credited to each funnel step up to their deepest step."""
    return FN.funnel_stats(read_web_events(spark, tables_dir))


FUNNEL_STATS_SQL = _FUNNEL_CTE + "SELECT * FROM funnel"


def funnel_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel users per day and step with the rate from the previous present step."""
    return FN.funnel_conversion(FN.funnel_stats(read_web_events(spark, tables_dir)))


FUNNEL_CONVERSION_SQL = _FUNNEL_CTE + "SELECT * FROM conv"


def funnel_report_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01") -> DataFrame:
    """One day's funnel: step, url, users and rate, ordered by step."""
    d = _date(day)
    ev = read_web_events(spark, tables_dir).where(ts_range_for_days("ts_ms", d, d))
    conv = FN.funnel_conversion(FN.funnel_stats(ev)).where(F.col("day") == F.lit(d))
    return conv.select("step", "url", "users", "rate").orderBy("step")


FUNNEL_REPORT_SQL = _FUNNEL_CTE + "SELECT step, url, users, rate FROM conv WHERE day = DATE '2025-04-01' ORDER BY step"


def ordered_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day who passed the funnel steps in time order."""
    return FN.ordered_funnel(read_web_events(spark, tables_dir))


ORDERED_FUNNEL_SQL = (
    EVENTS_CTE
    + """,
m AS (SELECT day, user_id, ts_ms, contains(page_url, '/home') m0, contains(page_url, '/products') m1,
  contains(page_url, '/cart') m2, contains(page_url, '/checkout') m3 FROM uev WHERE page_url IS NOT NULL),
t0 AS (SELECT day, user_id, min(ts_ms) t FROM m WHERE m0 GROUP BY 1, 2),
t1 AS (SELECT m.day, m.user_id, min(m.ts_ms) t FROM m JOIN t0 USING (day, user_id) WHERE m1 AND m.ts_ms >= t0.t GROUP BY 1, 2),
t2 AS (SELECT m.day, m.user_id, min(m.ts_ms) t FROM m JOIN t1 USING (day, user_id) WHERE m2 AND m.ts_ms >= t1.t GROUP BY 1, 2),
t3 AS (SELECT m.day, m.user_id, min(m.ts_ms) t FROM m JOIN t2 USING (day, user_id) WHERE m3 AND m.ts_ms >= t2.t GROUP BY 1, 2),
r AS (
  SELECT day, 0 AS step, '/home' AS url FROM t0 UNION ALL SELECT day, 1, '/products' FROM t1
  UNION ALL SELECT day, 2, '/cart' FROM t2 UNION ALL SELECT day, 3, '/checkout' FROM t3
)
SELECT day, CAST(step AS INTEGER) AS step, url, count(*)::BIGINT AS users FROM r GROUP BY 1, 2, 3
"""
)


def user_active_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active days per user, with the first and last of them."""
    return R.user_active_days(read_web_events(spark, tables_dir))


_USER_DAYS_CTE = EVENTS_CTE + """,
ud AS (SELECT DISTINCT user_id, day FROM uev)
"""

USER_ACTIVE_DAYS_SQL = (
    _USER_DAYS_CTE
    + "SELECT user_id, count(*)::BIGINT AS active_days, min(day) AS first_day, max(day) AS last_day FROM ud GROUP BY user_id"
)


def user_retention_job(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Of the users active on each base day, how many are active on each of the next days."""
    return R.user_retention(read_web_events(spark, tables_dir), horizon)


_RETENTION_CTE = (
    _USER_DAYS_CTE
    + """,
ret AS (
  SELECT a.day AS base_day, b.day AS active_day, count(*)::BIGINT AS users
  FROM ud a JOIN ud b ON a.user_id = b.user_id AND b.day BETWEEN a.day AND a.day + 7
  GROUP BY 1, 2
)
"""
)

USER_RETENTION_SQL = _RETENTION_CTE + "SELECT * FROM ret"


def retention_summary_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01", horizon: int = 7) -> DataFrame:
    """Retention rows of one base day, ascending by active day."""
    d = _date(day)
    return R.retention_for_base_days(read_web_events(spark, tables_dir), [d], horizon).orderBy("active_day")


RETENTION_SUMMARY_SQL = _RETENTION_CTE + "SELECT * FROM ret WHERE base_day = DATE '2025-04-01' ORDER BY active_day"


def active_days_window_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01", lookback: int = 7) -> DataFrame:
    """Each user's active days from ``day - lookback`` to ``day + 7``."""
    return R.active_days_window(read_web_events(spark, tables_dir), _date(day), lookback)


ACTIVE_DAYS_WINDOW_SQL = (
    _USER_DAYS_CTE
    + """SELECT user_id, list(day ORDER BY day) AS active_days FROM ud
WHERE day BETWEEN DATE '2025-04-01' - 7 AND DATE '2025-04-01' + 7 GROUP BY user_id"""
)


def new_vs_returning_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's visitors split into first-time and returning users."""
    return R.new_vs_returning_daily(read_web_events(spark, tables_dir))


NEW_VS_RETURNING_DAILY_SQL = (
    _USER_DAYS_CTE
    + """, f AS (SELECT user_id, min(day) AS first FROM ud GROUP BY user_id)
SELECT day, count(*) FILTER (WHERE day = first)::BIGINT AS new_users, count(*) FILTER (WHERE day > first)::BIGINT AS returning_users
FROM ud JOIN f USING (user_id) GROUP BY day"""
)


def first_visit_cohort_retention_job(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Retention of first-visit cohorts by days since the first visit."""
    return R.first_visit_cohort_retention(read_web_events(spark, tables_dir), horizon)


FIRST_VISIT_COHORT_RETENTION_SQL = (
    _USER_DAYS_CTE
    + """, f AS (SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY user_id)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*)::BIGINT AS users
FROM ud JOIN f USING (user_id) WHERE day - cohort_day <= 7 GROUP BY 1, 2"""
)


def rolling_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users on windows ending each day."""
    return R.rolling_active_users(read_web_events(spark, tables_dir))


ROLLING_ACTIVE_USERS_SQL = (
    _USER_DAYS_CTE
    + """, days AS (SELECT DISTINCT day FROM ud)
SELECT d.day,
  count(DISTINCT u.user_id) FILTER (WHERE u.day = d.day)::BIGINT AS dau,
  count(DISTINCT u.user_id) FILTER (WHERE u.day >= d.day - 6)::BIGINT AS wau,
  count(DISTINCT u.user_id)::BIGINT AS mau
FROM days d JOIN ud u ON u.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""
)


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events cut into sessions by 30 minutes of inactivity."""
    s = S.user_sessions(read_web_events(spark, tables_dir))
    return s.select("user_id", "session_start_ms", "session_end_ms", "events", "pages", "day")


_SESSIONS_CTE = (
    EVENTS_CTE
    + """,
o AS (SELECT user_id, ts_ms, page_url,
  CASE WHEN lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) IS NULL
    OR ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 1800000 THEN 1 ELSE 0 END AS brk
  FROM uev),
n AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS sid FROM o),
sess AS (
  SELECT user_id, sid, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*)::BIGINT AS events,
    count(DISTINCT page_url)::BIGINT AS pages, CAST(epoch_ms(min(ts_ms)) AS DATE) AS day,
    arg_min(page_url, (ts_ms, page_url)) FILTER (WHERE page_url IS NOT NULL) AS entry_page,
    arg_max(page_url, (ts_ms, page_url)) FILTER (WHERE page_url IS NOT NULL) AS exit_page
  FROM n GROUP BY user_id, sid
)
"""
)

USER_SESSIONS_SQL = _SESSIONS_CTE + "SELECT user_id, session_start_ms, session_end_ms, events, pages, day FROM sess"


def session_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, bounce rate and mean session length per day."""
    return S.session_daily_stats(S.user_sessions(read_web_events(spark, tables_dir)))


SESSION_DAILY_STATS_SQL = (
    _SESSIONS_CTE
    + """SELECT day, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users,
  avg(CASE WHEN events = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS bounce_rate, avg(events)::DOUBLE AS avg_events,
  avg(session_end_ms - session_start_ms)::DOUBLE AS avg_length_ms FROM sess GROUP BY day"""
)


def entry_exit_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page starts and ends a session, per day."""
    return S.entry_exit_pages(S.user_sessions(read_web_events(spark, tables_dir)))


ENTRY_EXIT_PAGES_SQL = (
    _SESSIONS_CTE
    + """, e AS (SELECT day, entry_page AS page_url, 1 AS e, 0 AS x FROM sess WHERE entry_page IS NOT NULL
  UNION ALL SELECT day, exit_page, 0, 1 FROM sess WHERE exit_page IS NOT NULL)
SELECT day, page_url, sum(e)::BIGINT AS entries, sum(x)::BIGINT AS exits FROM e GROUP BY 1, 2"""
)


def page_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of moves from one page to the next within sessions."""
    return S.page_transitions(read_web_events(spark, tables_dir))


PAGE_TRANSITIONS_SQL = (
    _SESSIONS_CTE
    + """, pr AS (SELECT user_id, sid, page_url AS to_page,
  lag(page_url) OVER (PARTITION BY user_id, sid ORDER BY ts_ms, page_url) AS from_page
  FROM n WHERE page_url IS NOT NULL)
SELECT from_page, to_page, count(*)::BIGINT AS transitions, count(DISTINCT user_id)::BIGINT AS users
FROM pr WHERE from_page IS NOT NULL GROUP BY 1, 2"""
)


def user_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user: volume, span, breadth of pages and purchases."""
    return U.user_activity_summary(read_web_events(spark, tables_dir))


USER_ACTIVITY_SUMMARY_SQL = (
    EVENTS_CTE
    + """SELECT user_id, count(*)::BIGINT AS events, count(DISTINCT day)::BIGINT AS active_days, min(ts_ms) AS first_ts_ms,
  max(ts_ms) AS last_ts_ms, count(DISTINCT page_url)::BIGINT AS distinct_pages,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases FROM uev GROUP BY user_id"""
)


def heavy_users_top_job(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """For every day the users with the most events and their share of the day."""
    return U.heavy_users_top(read_web_events(spark, tables_dir), limit)


HEAVY_USERS_TOP_SQL = (
    EVENTS_CTE
    + """, p AS (SELECT day, user_id, count(*)::BIGINT AS events FROM uev GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, user_id) AS INTEGER) AS rank,
  events::DOUBLE / sum(events) OVER (PARTITION BY day) AS share FROM p)
SELECT day, rank, user_id, events, share FROM r WHERE rank <= 10"""
)
