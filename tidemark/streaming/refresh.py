"""Result tables kept current from an event stream.

``DayRefresher`` is the ``foreachBatch`` sink of the event stream. It works on whole
days, so that an event forty days late updates its own day:

1. a batch's rows are added up to a few small tables: hours and deepest funnel step
   per user and day, page views and dwell times per hour, and the same per page and user;
2. these are written under (month, batch), so that a batch makes few files. A batch
   that is run again after a restart replaces its own rows;
3. the rows of every result table on the days that the batch touches are counted
   from what all batches have stored for these days, and replaced.

Distinct users are counted exactly. A trigger reads its own events and the stored rows
of the days it touches, with ``horizon`` days around them for retention. Events of
earlier batches are not read again, and other days are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.funnel import funnel_step, step_url
from tidemark.functions.rates import floor_mean
from tidemark.functions.time import utc_day, utc_hour
from tidemark.operators.events import page_events, user_events
from tidemark.operators.refresh import COLUMNS, TABLES, partition_column
from tidemark.operators.retention import retention_of_days
from tidemark.sources import store, versions
from tidemark.sources.store import at_once
from tidemark.sources.tables import ensure_checkpoint_dir
from tidemark.streaming.sinks import BATCH_COL, KEPT_VERSIONS, write_batch


def _figures() -> list[Column]:
    known = F.when(F.col("duration_ms") >= F.lit(0), F.col("duration_ms"))
    return [F.count("*").alias("pv"), F.coalesce(F.sum(known), F.lit(0)).alias("dur_sum"), F.count(known).alias("dur_n")]


def _visits(ev: DataFrame) -> DataFrame:
    """Per user and day: a bitmap of the hours with events, and the deepest funnel step."""
    hour = F.call_function("shiftleft", F.lit(1), utc_hour("ts_ms"))
    return user_events(ev).groupBy(utc_day("ts_ms").alias("day"), "user_id").agg(
        F.bit_or(hour).alias("hours"), F.max(funnel_step("page_url")).alias("depth")
    )


def _traffic(ev: DataFrame) -> DataFrame:
    return user_events(ev).groupBy(utc_day("ts_ms").alias("day"), utc_hour("ts_ms").alias("hour")).agg(*_figures())


def _pages(ev: DataFrame) -> DataFrame:
    return page_events(ev).groupBy(utc_day("ts_ms").alias("day"), "page_url", "user_id").agg(*_figures())


OTHER = "other"
#: Result tables with a few rows a day.
SMALL = {"daily_stats", "hourly_stats", "funnel_stats", "user_retention"}
#: What is stored of each batch, and the result tables that are counted from it.
STORED = {
    "visits": (_visits, {"daily_stats", "hourly_stats", "funnel_stats", "user_retention"}),
    "traffic": (_traffic, {"daily_stats", "hourly_stats"}),
    "pages": (_pages, {"page_stats"}),
}


def _mean_duration() -> Column:
    return floor_mean(F.sum("dur_sum"), F.sum("dur_n")).alias("avg_duration")


def _month(day: Column) -> Column:
    """The month under which a day's rows are stored; days of wrong clocks are stored together."""
    return F.when(day.between(F.lit(versions.FIRST_DAY).cast("date"), F.lit(versions.LAST_DAY).cast("date")), F.date_format(day, "yyyy-MM")).otherwise(OTHER)


def _months(days: Iterable[str]) -> set[str]:
    return {d[:7] if versions.FIRST_DAY <= d <= versions.LAST_DAY else OTHER for d in days}


def _days_around(days: Iterable[str], before: int, after: int) -> list[str]:
    """The given days, and as many days before and after each of them."""
    numbers = {dt.date.fromisoformat(d).toordinal() + k for d in days for k in range(-before, after + 1)}
    return [dt.date.fromordinal(n).isoformat() for n in sorted(numbers) if 1 <= n <= dt.date.max.toordinal()]


class DayRefresher:
    """``foreachBatch`` sink that folds each micro-batch into the chosen result tables."""

    def __init__(self, warehouse: str, tables: Sequence[str] = ("daily_stats", "hourly_stats"), horizon: int = 7):
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.warehouse = warehouse
        self.tables = list(tables)
        self.horizon = horizon

    def _read(self, spark: SparkSession, name: str, days: Iterable[str]) -> DataFrame:
        """What all batches have stored for the given days."""
        path, days = f"{self.warehouse}/_state/{name}", set(days)
        months = sorted(_months(days).intersection(store.partition_values(spark, path, "month")))
        stored = spark.read.option("basePath", path).parquet(*(f"{path}/month={m}" for m in months))
        return stored.where(f"day IN ({', '.join(f"DATE'{d}'" for d in sorted(days))})")

    def _replace(self, rows: DataFrame, table: str, days: list[str]) -> None:
        path = f"{self.warehouse}/{table}"
        versions.replace(rows.select(*COLUMNS[table]), path, partition_column(table), days, together=table in SMALL)
        versions.remove_replaced(rows.sparkSession, path, KEPT_VERSIONS)

    def _replace_funnel(self, alike: DataFrame, days: list[str]) -> None:
        steps = alike.where("depth IS NOT NULL").select("day", F.explode(F.sequence(F.lit(0), "depth")).alias("step"), "users")
        self._replace(steps.groupBy("day", "step").agg(F.sum("users").alias("users")).withColumn("url", step_url("step")), "funnel_stats", days)

    def _replace_traffic(self, alike: DataFrame, days: list[str]) -> None:
        # Hours and whole days (as hour -1) are counted in one go.
        active = alike.select("day", F.explode(F.sequence(F.lit(-1), F.lit(23))).alias("hour"), "hours", "users")
        active = active.where((F.col("hour") < 0) | (F.call_function("getbit", "hours", F.greatest("hour", F.lit(0))) == 1))
        traffic = self._read(alike.sparkSession, "traffic", days).withColumn("hour", F.explode(F.array("hour", F.lit(-1))))
        total = [F.sum("pv").alias("pv"), F.sum("pv").alias("total_events"), _mean_duration()]
        visitors = active.groupBy("day", "hour").agg(F.sum("users").alias("uv"))
        counted = traffic.groupBy("day", "hour").agg(*total).join(visitors, ["day", "hour"]).persist()
        parts = {"daily_stats": counted.where("hour < 0"), "hourly_stats": counted.where("hour >= 0")}
        try:
            at_once(alike.sparkSession, *(partial(self._replace, rows, table, days) for table, rows in parts.items() if table in self.tables))
        finally:
            counted.unpersist()

    def _replace_retention(self, spark: SparkSession, days: list[str]) -> None:
        base = _days_around(days, self.horizon, 0)
        active = self._read(spark, "visits", _days_around(days, self.horizon, self.horizon))
        rows = retention_of_days(active.select("user_id", F.unix_date("day").cast("long").alias("d")), self.horizon)
        self._replace(rows.where(f"base_day IN ({', '.join(f"DATE'{d}'" for d in base)})"), "user_retention", base)

    def _replace_pages(self, spark: SparkSession, days: list[str]) -> None:
        pages = self._read(spark, "pages", days).groupBy("day", "page_url")
        rows = pages.agg(F.sum("pv").alias("pv"), _mean_duration(), F.count_distinct("user_id").alias("unique_users"))
        self._replace(rows, "page_stats", days)

    def _store(self, batch: DataFrame, batch_id: int) -> dict[str, list[str]]:
        """Store what the chosen tables need of a batch; returns the days it touches."""
        events = batch.select("user_id", "page_url", "ts_ms", "duration_ms").persist()

        def store_part(name: str) -> list[str]:
            path = f"{self.warehouse}/_state/{name}"
            rows = STORED[name][0](events).withColumn("month", _month(F.col("day")))
            write_batch(rows.sortWithinPartitions("month", "day"), path, batch_id, ["month"])
            # Visits and traffic are counted from the same events.
            return [] if name == "traffic" else self._stored_days(batch.sparkSession, path, batch_id)

        names = [name for name, (_, used_by) in STORED.items() if used_by.intersection(self.tables)]
        try:
            return dict(zip(names, at_once(batch.sparkSession, *(partial(store_part, name) for name in names))))
        finally:
            events.unpersist()

    def _stored_days(self, spark: SparkSession, path: str, batch_id: int) -> list[str]:
        """The days for which a batch has stored rows."""
        months = [m for m in store.partition_values(spark, path, "month") if store.path_exists(spark, f"{path}/month={m}/{BATCH_COL}={batch_id}")]
        if not months:
            return []
        rows = spark.read.schema("day date").parquet(*(f"{path}/month={m}/{BATCH_COL}={batch_id}" for m in months))
        return sorted(r[0] for r in rows.select(F.col("day").cast("string")).distinct().collect())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = self._store(batch, batch_id)
        steps = []
        if days := touched.get("pages"):
            steps.append(partial(self._replace_pages, spark, days))
        if days := touched.get("visits"):
            visitors = self._read(spark, "visits", days).groupBy("day", "user_id").agg(F.bit_or("hours").alias("hours"), F.max("depth").alias("depth"))
            # Users with the same hours and depth are counted together from here on.
            alike = visitors.groupBy("day", "hours", "depth").agg(F.count("*").alias("users"))
            if "funnel_stats" in self.tables:
                steps.append(partial(self._replace_funnel, alike, days))
            if {"daily_stats", "hourly_stats"}.intersection(self.tables):
                steps.append(partial(self._replace_traffic, alike, days))
            if "user_retention" in self.tables:
                steps.append(partial(self._replace_retention, spark, days))
        at_once(spark, *steps)


def start_day_refresh(
    events: DataFrame,
    warehouse: str,
    checkpoint: str,
    tables: Sequence[str] = ("daily_stats", "hourly_stats"),
    trigger: dict | None = None,
    horizon: int = 7,
) -> StreamingQuery:
    """Start keeping ``tables`` current from an event stream; returns the running query."""
    ensure_checkpoint_dir(events.sparkSession)
    writer = events.writeStream.foreachBatch(DayRefresher(warehouse, tables, horizon)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).queryName("day_refresh").start()
