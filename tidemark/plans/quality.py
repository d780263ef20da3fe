"""Event-quality jobs over ``web_events``: validation, quarantine, repeats, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import events as E
from tidemark.sources.tables import read_web_events

_NINE = "user_id, event_type, page_url, referrer, ip_address, user_agent, ts_ms, duration_ms, received_ms"


def event_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the strict single-event and lenient batch rejection reasons."""
    return E.validate_events(read_web_events(spark, tables_dir))


EVENT_VALIDATION_SQL = f"""
SELECT {_NINE},
  CASE WHEN user_id IS NULL OR regexp_full_match(user_id, '[\\x00-\\x20]*') THEN 'user_missing'
       WHEN ts_ms IS NULL THEN 'timestamp_missing' END AS strict_reason,
  CASE WHEN user_id IS NULL THEN 'user_missing' WHEN ts_ms IS NULL THEN 'timestamp_missing' END AS lenient_reason
FROM web_events
"""


def timestamp_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose time cannot be bucketed into a day, with the reason."""
    return E.timestamp_quarantine(read_web_events(spark, tables_dir))


TIMESTAMP_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_NINE}, CASE WHEN ts_ms IS NULL THEN 'ts_missing'
    WHEN ts_ms < -62135596800000 OR ts_ms >= 253402300800000 THEN 'ts_out_of_range' END AS reason
  FROM web_events
) WHERE reason IS NOT NULL
"""


def event_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated events removed, one copy of each kept."""
    return E.dedup_events(read_web_events(spark, tables_dir))


EVENT_DEDUP_SQL = f"SELECT DISTINCT {_NINE} FROM web_events"


def duplicate_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row values occurring more than once, with their number of copies."""
    return E.duplicate_events(read_web_events(spark, tables_dir))


DUPLICATE_EVENT_REPORT_SQL = f"SELECT {_NINE}, count(*)::BIGINT AS copies FROM web_events GROUP BY ALL HAVING count(*) >= 2"


def late_event_report_job(spark: SparkSession, tables_dir: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per event day, how many events arrived late or early and how late at most."""
    return E.late_event_report(read_web_events(spark, tables_dir), late_ms)


LATE_EVENT_REPORT_SQL = """
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE received_ms - ts_ms > 3600000)::BIGINT AS late_events,
  count(*) FILTER (WHERE received_ms - ts_ms < 0)::BIGINT AS early_events,
  max(received_ms - ts_ms) AS max_lateness_ms
FROM web_events WHERE ts_ms >= -62135596800000 AND ts_ms < 253402300800000 GROUP BY 1
"""
