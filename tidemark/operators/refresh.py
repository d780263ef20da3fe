"""Building and refreshing the five result tables.

The tables live in one warehouse folder and are replaced by whole partitions,
in one step each (see ``tidemark.sources.versions``):

- ``daily_stats``, ``hourly_stats``, ``page_stats`` and ``funnel_stats``,
  partitioned by ``day``;
- ``user_retention``, partitioned by ``base_day``.

A refresh of chosen days reads only those days of the events (a ``ts_ms``
range the Parquet reader can use) and replaces exactly those partitions. New
activity on day d changes retention base days d - horizon to d, which need
activity from d - horizon to d + horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import is_utc, ts_range_for_days, utc_day
from tidemark.operators import funnel as FN
from tidemark.operators import retention as R
from tidemark.operators import traffic as T
from tidemark.operators.events import in_zone
from tidemark.sources import store, versions

TABLES = ("daily_stats", "hourly_stats", "page_stats", "funnel_stats", "user_retention")

COLUMNS = {
    "daily_stats": ["day", "pv", "uv", "avg_duration", "total_events"],
    "hourly_stats": ["day", "hour", "pv", "uv", "total_events"],
    "page_stats": ["day", "page_url", "pv", "avg_duration", "unique_users"],
    "funnel_stats": ["day", "step", "url", "users"],
    "user_retention": ["base_day", "active_day", "users"],
}


def result_frames(ev: DataFrame, horizon: int = 7) -> dict[str, DataFrame]:
    """The five result tables of an event DataFrame."""
    return {
        "daily_stats": T.daily_stats(ev),
        "hourly_stats": T.hourly_stats(ev),
        "page_stats": T.page_stats(ev),
        "funnel_stats": FN.funnel_stats(ev),
        "user_retention": R.user_retention(ev, horizon),
    }


def partition_column(table: str) -> str:
    return "base_day" if table == "user_retention" else "day"


def build_tables(ev: DataFrame, warehouse: str, horizon: int = 7, tz: str = "UTC", tables: Iterable[str] = TABLES) -> None:
    """Write the result tables from scratch, by the days and hours of ``tz``; any failed write raises."""
    local = ev
    if not is_utc(tz):  # kept, as working out local times costs more than all the counting
        local = in_zone(ev.select("user_id", "page_url", "ts_ms", "duration_ms"), tz).persist()
    try:
        frames = result_frames(local, horizon)
        if local is not ev:
            local.count()  # fills the cache once, before all tables read it
        write = lambda name: versions.replace(frames[name], f"{warehouse}/{name}", partition_column(name), whole=True)
        store.at_once(ev.sparkSession, *(partial(write, name) for name in tables))
    finally:
        if local is not ev:
            local.unpersist()


def read_result(
    spark: SparkSession, warehouse: str, table: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """A result table with its columns in their documented order; with bounds, only the files of those days are read."""
    path = f"{warehouse}/{table}"
    if start is None and end is None:
        return versions.read(spark, path).select(*COLUMNS[table])
    return versions.read_range(spark, path, start and start.isoformat(), end and end.isoformat()).select(*COLUMNS[table])


def keyed_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """All result tables as rows of one key-value store: table, key, events, users and mean dwell time.

    Keys start with the day (yyyyMMdd), so a scan of a key range reads a range of days.
    """
    ymd = lambda day: F.date_format(day, "yyyyMMdd")
    none = F.lit(None).cast("long")
    parts = {
        "daily_stats": (ymd("day"), "pv", "uv", "avg_duration"),
        "hourly_stats": (F.concat(ymd("day"), F.lpad(F.col("hour").cast("string"), 2, "0")), "pv", "uv", none),
        "page_stats": (F.concat(ymd("day"), F.lit("_"), "page_url"), "pv", "unique_users", "avg_duration"),
        "funnel_stats": (F.concat(ymd("day"), F.lit("_"), F.col("step").cast("string")), none, "users", none),
        "user_retention": (F.concat(ymd("base_day"), F.lit("_"), ymd("active_day")), none, "users", none),
    }
    names = ("row_key", "events", "users", "avg_duration")
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return reduce(
        DataFrame.unionByName,
        [
            read_result(spark, warehouse, table).select(F.lit(table).alias("stats_table"), *[column(c).alias(n) for c, n in zip(values, names)])
            for table, values in parts.items()
        ],
    )


#: Time ranges that a filter for chosen days compares each row with, at most.
MAX_RANGES = 8


def _days_predicate(days: list[dt.date]) -> Column:
    """Rows of the given ascending days: a few time ranges for the Parquet reader, then a lookup of the day.

    Wrong clocks can make thousands of days far apart, too many to compare each row with.
    """
    widest = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[: MAX_RANGES - 1]
    ranges = pairwise([0, *sorted(widest), len(days)])
    near = reduce(Column.__or__, (ts_range_for_days("ts_ms", days[first], days[end - 1]) for first, end in ranges))
    return near & utc_day("ts_ms").isin(days)


def refresh_days(spark: SparkSession, ev: DataFrame, warehouse: str, days: Iterable[dt.date], horizon: int = 7) -> None:
    """Recompute the given days in every result table and replace exactly those partitions.

    Rows of other days are never read for the day tables. A requested day
    without rows is cleared. Retention base days d - horizon .. d are
    recomputed from activity d - horizon .. d + horizon. Rerunning with the
    same input leaves every table unchanged.
    """
    days = sorted(set(days))
    if not days:
        return
    keys = [d.isoformat() for d in days]
    wanted = F.col("day").isin(*[F.lit(d) for d in days])
    chosen = ev.where(_days_predicate(days))
    frames = {
        "daily_stats": T.daily_stats(chosen).where(wanted),
        "hourly_stats": T.hourly_stats(chosen).where(wanted),
        "page_stats": T.page_stats(chosen).where(wanted),
        "funnel_stats": FN.funnel_stats(chosen).where(wanted),
    }
    steps = [partial(versions.replace, df, f"{warehouse}/{name}", "day", keys) for name, df in frames.items()]
    store.at_once(spark, *steps, partial(refresh_retention, spark, ev, warehouse, days, horizon))


def affected_base_days(days: Iterable[dt.date], horizon: int = 7) -> list[dt.date]:
    out = set()
    for d in days:
        for k in range(horizon + 1):
            out.add(d - dt.timedelta(days=k))
    return sorted(out)


def refresh_retention(spark: SparkSession, ev: DataFrame, warehouse: str, days: Iterable[dt.date], horizon: int = 7) -> list[dt.date]:
    """Replace the retention base days that new data on ``days`` can change; returns them."""
    base = affected_base_days(days, horizon)
    if not base:
        return []
    rows = R.retention_for_base_days(ev, base, horizon)
    versions.replace(rows, f"{warehouse}/user_retention", "base_day", [d.isoformat() for d in base])
    return base


def tsv_lines(daily: DataFrame, hourly: DataFrame, pages: DataFrame) -> DataFrame:
    """kind, key and text line of the tab-separated copies of the three tables."""
    ymd = F.date_format("day", "yyyyMMdd")
    d = daily.select(F.lit("daily").alias("kind"), ymd.alias("key"), "pv", "uv").select(
        "kind", "key", F.concat_ws("\t", "key", F.col("pv").cast("string"), F.col("uv").cast("string")).alias("line")
    )
    h = hourly.select(
        F.lit("hourly").alias("kind"), F.concat(ymd, F.lpad(F.col("hour").cast("string"), 2, "0")).alias("key"), "pv", "uv"
    ).select("kind", "key", F.concat_ws("\t", "key", F.col("pv").cast("string"), F.col("uv").cast("string")).alias("line"))
    p = pages.select(F.lit("page").alias("kind"), F.concat(ymd, F.lit("|"), F.col("page_url")).alias("key"), "pv").select(
        "kind", "key", F.concat_ws("\t", "key", F.col("pv").cast("string")).alias("line")
    )
    return d.unionByName(h).unionByName(p)


def export_tsv(lines: DataFrame, folder: str) -> None:
    """One text folder per kind, lines in ascending key order."""
    for kind in ("daily", "hourly", "page"):
        store.export_sorted_text(lines.where(F.col("kind") == F.lit(kind)), f"{folder}/{kind}")
