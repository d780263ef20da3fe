"""Row-level operators on the event table.

Each metric has its own validity rule, so there is no single "clean events"
filter: user metrics need a user and a usable time, page metrics need a page
and a usable time (anonymous rows count), funnels need all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank
from tidemark.functions.time import MAX_TS_MS, MIN_TS_MS, day_in_zone, hour_in_zone, is_utc, local_ms, usable_time, utc_day, utc_hour
from tidemark.sources.tables import EVENT_FIELDS, WEB_EVENT_FIELDS


def user_events(ev: DataFrame) -> DataFrame:
    """Rows with a user and a usable time (daily, hourly, retention, sessions)."""
    return ev.where(F.col("user_id").isNotNull() & usable_time("ts_ms"))


def page_events(ev: DataFrame) -> DataFrame:
    """Rows with a page and a usable time; the user may be null."""
    return ev.where(F.col("page_url").isNotNull() & usable_time("ts_ms"))


def timed_events(ev: DataFrame) -> DataFrame:
    """Rows with a usable time, whatever else is missing."""
    return ev.where(usable_time("ts_ms"))


def in_zone(ev: DataFrame, tz: str) -> DataFrame:
    """Events with ``ts_ms`` moved to the wall clock of ``tz``, so that all UTC metrics count local days and hours."""
    return ev if is_utc(tz) else ev.withColumn("ts_ms", local_ms("ts_ms", tz))


def with_day(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    return ev.withColumn("day", day_in_zone("ts_ms", tz))


def with_day_hour(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    return ev.withColumn("day", day_in_zone("ts_ms", tz)).withColumn("hour", hour_in_zone("ts_ms", tz))


def normalize_events(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    """Project the eight event fields unchanged and add day and hour in ``tz``.

    Day and hour are null when the time is missing or outside years 1-9999.
    """
    return ev.select(
        *[F.col(c) for c in EVENT_FIELDS],
        day_in_zone("ts_ms", tz).alias("day"),
        hour_in_zone("ts_ms", tz).alias("hour"),
    )


def strict_reason(user, ts):
    """Single-event rule: a null or blank user, then a null time, is rejected."""
    return F.when(user.isNull() | is_blank(user), F.lit("user_missing")).when(ts.isNull(), F.lit("timestamp_missing"))


def lenient_reason(user, ts):
    """Batch rule: only nulls are rejected; a blank user passes."""
    return F.when(user.isNull(), F.lit("user_missing")).when(ts.isNull(), F.lit("timestamp_missing"))


def validate_events(ev: DataFrame) -> DataFrame:
    """Every row with the rejection reason of both ingest rules (null = accepted)."""
    u, t = F.col("user_id"), F.col("ts_ms")
    return ev.select(
        *[F.col(c) for c in WEB_EVENT_FIELDS],
        strict_reason(u, t).alias("strict_reason"),
        lenient_reason(u, t).alias("lenient_reason"),
    )


def timestamp_quarantine(ev: DataFrame) -> DataFrame:
    """Rows whose time cannot be bucketed: null or outside years 1-9999."""
    t = F.col("ts_ms")
    reason = F.when(t.isNull(), F.lit("ts_missing")).when(
        (t < F.lit(MIN_TS_MS)) | (t >= F.lit(MAX_TS_MS)), F.lit("ts_out_of_range")
    )
    return ev.select(*[F.col(c) for c in WEB_EVENT_FIELDS], reason.alias("reason")).where(F.col("reason").isNotNull())


#: Rows that one task compares with each other, as all their values are kept in memory.
ROWS_PER_TASK = 200_000


def _equal_rows_together(ev: DataFrame) -> DataFrame:
    """``ev`` with equal rows in the same partition, and more partitions the more rows there are."""
    return ev.repartition(ev.count() // ROWS_PER_TASK + 1, "user_id", "ts_ms", "received_ms")


def dedup_events(ev: DataFrame) -> DataFrame:
    """One row per distinct row value; nulls compare equal, text exactly."""
    return _equal_rows_together(ev.select(*WEB_EVENT_FIELDS)).dropDuplicates()


def duplicate_events(ev: DataFrame) -> DataFrame:
    """Row values that occur at least twice, with their number of copies."""
    return (
        _equal_rows_together(ev)
        .groupBy(*WEB_EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_event_report(ev: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per event day: events, late and early arrivals, and the largest lateness."""
    lateness = F.col("received_ms") - F.col("ts_ms")
    return (
        timed_events(ev)
        .select(utc_day("ts_ms").alias("day"), lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lateness") > F.lit(late_ms)).alias("late_events"),
            F.count_if(F.col("lateness") < F.lit(0)).alias("early_events"),
            F.max("lateness").alias("max_lateness_ms"),
        )
    )


__all__ = [
    "user_events",
    "page_events",
    "timed_events",
    "with_day",
    "with_day_hour",
    "normalize_events",
    "validate_events",
    "timestamp_quarantine",
    "dedup_events",
    "duplicate_events",
    "late_event_report",
    "utc_day",
    "utc_hour",
]
