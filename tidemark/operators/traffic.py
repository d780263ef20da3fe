"""Traffic aggregates: daily, hourly and per-page views, visitors and dwell time.

All distinct counts are exact. Spark plans them as a partial aggregate keyed
by (group, user) followed by a final aggregate, so a hot user contributes
one row per map task, not one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.rates import floor_mean
from tidemark.functions.text import normalize_path
from tidemark.functions.time import day_in_zone, hour_in_zone, utc_day, utc_hour
from tidemark.operators.events import page_events, timed_events, user_events


def _known_duration() -> Column:
    d = F.col("duration_ms")
    return F.when(d >= F.lit(0), d)


def _duration_aggs() -> list[Column]:
    return [
        F.sum(_known_duration()).alias("_dur_sum"),
        F.count(_known_duration()).alias("_dur_n"),
    ]


def _avg_duration() -> Column:
    return floor_mean(F.col("_dur_sum"), F.col("_dur_n")).alias("avg_duration")


def daily_stats(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    """pv, uv, avg_duration and total_events per day (user rows, any event type)."""
    return (
        user_events(ev)
        .select(day_in_zone("ts_ms", tz).alias("day"), "user_id", "duration_ms")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"), *_duration_aggs())
        .select("day", "pv", "uv", _avg_duration(), F.col("pv").alias("total_events"))
    )


def hourly_stats(ev: DataFrame, tz: str = "UTC") -> DataFrame:
    """pv, uv and total_events per (day, hour); empty hours have no row."""
    return (
        user_events(ev)
        .select(day_in_zone("ts_ms", tz).alias("day"), hour_in_zone("ts_ms", tz).alias("hour"), "user_id")
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
        .select("day", "hour", "pv", "uv", F.col("pv").alias("total_events"))
    )


def page_stats(ev: DataFrame) -> DataFrame:
    """pv, avg_duration and unique_users per (day, exact page_url); anonymous rows count."""
    return (
        page_events(ev)
        .select(utc_day("ts_ms").alias("day"), "page_url", "user_id", "duration_ms")
        .groupBy("day", "page_url")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("unique_users"), *_duration_aggs())
        .select("day", "page_url", "pv", _avg_duration(), "unique_users")
    )


def page_path_stats(ev: DataFrame) -> DataFrame:
    """Page views per day on normalised paths (case, slash, query and host merged)."""
    return (
        page_events(ev)
        .select(utc_day("ts_ms").alias("day"), normalize_path("page_url").alias("path"), "user_id")
        .groupBy("day", "path")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("unique_users"))
    )


def top_per_day(df: DataFrame, order: list[Column], limit: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``limit`` rows per day under ``order``, numbered from 1.

    The ``row_number() <= limit`` filter lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task sends at most
    ``limit`` rows per day.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    w = Window.partitionBy("day").orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(limit))


def top_pages(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Per day the most viewed pages, ties by URL ascending (code point order)."""
    ranked = top_per_day(page_stats(ev), [F.col("pv").desc(), F.col("page_url").asc()], limit)
    return ranked.select("day", "rank", "page_url", "pv", "avg_duration", "unique_users")


def top_referrers(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Per day the referrers sending the most events (non-null, non-empty)."""
    agg = (
        timed_events(ev)
        .where(F.col("referrer").isNotNull() & (F.col("referrer") != F.lit("")))
        .select(utc_day("ts_ms").alias("day"), "referrer", "user_id")
        .groupBy("day", "referrer")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )
    ranked = top_per_day(agg, [F.col("events").desc(), F.col("referrer").asc()], limit)
    return ranked.select("day", "rank", "referrer", "events", "users")


def _per_day_by(ev: DataFrame, key: str) -> DataFrame:
    return (
        user_events(ev)
        .select(utc_day("ts_ms").alias("day"), key, "user_id")
        .groupBy("day", key)
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def user_agent_breakdown(ev: DataFrame) -> DataFrame:
    """Events and distinct users per day and exact user agent (null is a group)."""
    return _per_day_by(ev, "user_agent")


def daily_event_type_mix(ev: DataFrame) -> DataFrame:
    """Events and distinct users per day and exact event type (null is a group)."""
    return _per_day_by(ev, "event_type")


def weekly_stats(ev: DataFrame) -> DataFrame:
    """pv, uv and active days per Monday-to-Sunday UTC week."""
    days = user_events(ev).select(utc_day("ts_ms").alias("day"), "user_id")
    return (
        days.select(F.trunc("day", "week").alias("week_start"), "day", "user_id")
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct("user_id").alias("uv"),
            F.count_distinct("day").alias("active_days"),
        )
    )


def monthly_stats(ev: DataFrame) -> DataFrame:
    """pv, uv and mean dwell time per UTC calendar month."""
    return (
        user_events(ev)
        .select(F.trunc(utc_day("ts_ms"), "month").alias("month"), "user_id", "duration_ms")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"), *_duration_aggs())
        .select("month", "pv", "uv", _avg_duration())
    )


def hourly_weekday_heatmap(ev: DataFrame) -> DataFrame:
    """pv, uv and contributing dates per (weekday 1=Monday..7, hour)."""
    base = user_events(ev).select(utc_day("ts_ms").alias("day"), utc_hour("ts_ms").alias("hour"), "user_id")
    return (
        base.select((F.weekday("day") + F.lit(1)).alias("weekday"), "hour", "day", "user_id")
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct("user_id").alias("uv"),
            F.count_distinct("day").alias("days"),
        )
    )


def page_trend(ev: DataFrame) -> DataFrame:
    """Day-over-day change of each page's views.

    The window runs over the (day, page) aggregate, so a page has at most one
    row per calendar day in its partition however hot it is.
    """
    pv = (
        page_events(ev)
        .select(utc_day("ts_ms").alias("day"), "page_url")
        .groupBy("day", "page_url")
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    w = Window.partitionBy("page_url").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_pv = F.lag("pv").over(w)
    out = pv.select(
        "day",
        "page_url",
        "pv",
        F.when(F.date_diff("day", prev_day) == F.lit(1), prev_pv).alias("prev_pv"),
    )
    return out.withColumn("change", F.col("pv") - F.col("prev_pv"))


def daily_pv(ev: DataFrame) -> DataFrame:
    """Rows per day with a user and a usable time."""
    return user_events(ev).select(utc_day("ts_ms").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def dense_days(daily: DataFrame, value_cols: list[str]) -> DataFrame:
    """Fill the days between the first and last day with zero rows.

    The calendar comes from the min and max of the (small, per-day) input
    and is joined back on ``day``.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left")
    return filled.select("day", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols])


def traffic_anomaly_days(ev: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Flag days whose pv strays more than ``sigmas`` population deviations from the previous week.

    Days without rows between the first and last day count as pv 0. Each day
    is paired with its seven predecessors by exploding the offsets 1..7 and
    equi-joining on the day, so the series stays partitioned; a day has all
    seven predecessors exactly when it lies at least a week after the first.
    """
    series = dense_days(daily_pv(ev), ["pv"])
    lagged = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("k"), F.col("day").alias("src_day"), F.col("pv").alias("src_pv")
    ).select(F.date_add("src_day", F.col("k")).alias("day"), "src_pv")
    stats = lagged.groupBy("day").agg(
        F.avg("src_pv").alias("_mean"), F.stddev_pop("src_pv").alias("_std"), F.count(F.lit(1)).alias("_n")
    )
    joined = series.join(stats, "day", "left")
    full = F.col("_n") == F.lit(7)
    mean = F.when(full, F.col("_mean"))
    std = F.when(full, F.col("_std"))
    return joined.select(
        "day",
        F.col("pv").cast("long").alias("pv"),
        mean.alias("mean_prev7"),
        std.alias("std_prev7"),
        F.coalesce(F.abs(F.col("pv") - mean) > F.lit(sigmas) * std, F.lit(False)).alias("anomaly"),
    )
