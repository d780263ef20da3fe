"""Daily and hourly figures and retention, kept current from an event stream by one query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.refresh import start_day_refresh

ACTIVITY_TABLES = ("daily_stats", "hourly_stats", "user_retention")


def start_activity_tables(
    events: DataFrame, warehouse: str, checkpoint: str, horizon: int = 7, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``daily_stats``, ``hourly_stats`` and ``user_retention`` current from an event stream."""
    return start_day_refresh(events, warehouse, checkpoint, ACTIVITY_TABLES, trigger, horizon)
