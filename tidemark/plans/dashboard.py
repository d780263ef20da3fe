"""One day's dashboard in a single row.

The row holds the day's traffic totals, its hourly profile, its top pages,
its funnel with conversion rates and the retention of its visitors over the
following days. Only the needed days are read: the scan filters ``ts_ms`` to
the day (and the retention horizon after it), so Parquet skips the rest.
Every nested list is bounded: 24 hours, ``limit`` pages, the funnel steps
and ``horizon + 1`` retention days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ts_range_for_days
from tidemark.operators import funnel as FN
from tidemark.operators import retention as R
from tidemark.operators import traffic as T
from tidemark.sources.tables import read_web_events


def _listed(df: DataFrame, name: str, order: str, fields: list[str]) -> DataFrame:
    """Collapse the rows of ``df`` into one sorted list column ``name``."""
    return df.agg(F.array_sort(F.collect_list(F.struct(order, *fields))).alias(name))


def dashboard_day_bundle(ev: DataFrame, day: dt.date, limit: int = 10, horizon: int = 7) -> DataFrame:
    """The dashboard row of ``day``: day, daily, hourly, top_pages, funnel, retention."""
    spark = ev.sparkSession
    day_ev = ev.where(ts_range_for_days("ts_ms", day, day))
    ahead = ev.where(ts_range_for_days("ts_ms", day, day + dt.timedelta(days=horizon)))
    on_day = F.col("day") == F.lit(day)
    daily = T.daily_stats(day_ev).where(on_day).select(F.struct("pv", "uv", "avg_duration", "total_events").alias("daily"))
    hourly = _listed(T.hourly_stats(day_ev).where(on_day), "hourly", "hour", ["pv", "uv"])
    top = _listed(T.top_pages(day_ev, limit).where(on_day), "top_pages", "rank", ["page_url", "pv", "unique_users", "avg_duration"])
    funnel = _listed(FN.funnel_conversion(FN.funnel_stats(day_ev)).where(on_day), "funnel", "step", ["url", "users", "rate"])
    retention = _listed(R.retention_for_base_days(ahead, [day], horizon), "retention", "active_day", ["users"])
    row = spark.range(1).select(F.lit(day).alias("day"))
    for part in (daily, hourly, top, funnel, retention):
        row = row.join(part, how="left")
    return row


def dashboard_day_bundle_job(spark: SparkSession, tables_dir: str, day: str = "2025-04-01") -> DataFrame:
    """The dashboard row of one day."""
    return dashboard_day_bundle(read_web_events(spark, tables_dir), dt.date.fromisoformat(day))
