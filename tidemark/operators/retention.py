"""Active days, retention and cohorts.

The unit is the (user, day) activity table. Per-user work uses the sorted
set of a user's active days: its size is bounded by the number of calendar
days in the log (not by the number of events), so even the busiest account
yields one small array, built with a map-side partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_day, floor_div, ts_range_for_days, utc_day
from tidemark.operators.events import user_events

#: Days in a bitmap: the bits of a BIGINT but for its sign.
_BITS = 63


def user_days(ev: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs of user rows."""
    return user_events(ev).select("user_id", utc_day("ts_ms").alias("day")).distinct()


def user_day_sets(ev: DataFrame) -> DataFrame:
    """One row per user with the ascending array of their active days."""
    return (
        user_events(ev)
        .select("user_id", utc_day("ts_ms").alias("day"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def user_active_days(ev: DataFrame) -> DataFrame:
    """Distinct active days per user with the first and last of them."""
    return (
        user_events(ev)
        .select("user_id", utc_day("ts_ms").alias("day"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("day").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _pairs_within(days_col: str, horizon: int):
    """(base, active) pairs of one day array with 0 <= active - base <= horizon."""
    return F.explode(
        F.flatten(
            F.transform(
                F.col(days_col),
                lambda b: F.transform(
                    F.filter(F.col(days_col), lambda a: (a >= b) & (a <= F.date_add(b, horizon))),
                    lambda a: F.struct(b.alias("base_day"), a.alias("active_day")),
                ),
            )
        )
    )


def retention_from_day_sets(sets: DataFrame, horizon: int = 7) -> DataFrame:
    """Users active on both base_day and active_day, 0..horizon days apart."""
    if horizon < 0:
        raise ValueError("horizon must not be negative")
    pairs = sets.select(_pairs_within("days", horizon).alias("p")).select("p.base_day", "p.active_day")
    return pairs.groupBy("base_day", "active_day").agg(F.count(F.lit(1)).alias("users"))


def _pairs_from_bitmaps(active_days: DataFrame, horizon: int) -> DataFrame:
    """Retention pairs of (user_id, d) rows from one bitmap per user and stretch of days.

    A bitmap covers the base days of its stretch and the ``horizon`` days after them. Rows
    are first added up to the days of the stretch itself; the first days of the next one are
    then copied from there. Users with equal bitmaps are counted before pairs are read off them.
    """
    stretch = _BITS - horizon
    shift = lambda bits, by: F.call_function("shiftleft", bits, by)
    flag = shift(F.lit(1).cast("long"), F.pmod("d", F.lit(stretch)).cast("int"))
    own = active_days.groupBy("user_id", floor_div(F.col("d"), stretch).alias("stretch")).agg(F.bit_or(flag).alias("days"))
    first = F.col("days").bitwiseAND(F.lit((1 << horizon) - 1).cast("long"))
    before = F.when(first != 0, F.struct((F.col("stretch") - 1).alias("stretch"), shift(first, F.lit(stretch)).alias("days")))
    places = own.select("user_id", F.explode(F.array_compact(F.array(F.struct("stretch", "days"), before))).alias("p"))
    bitmaps = places.groupBy("user_id", "p.stretch").agg(F.bit_or("p.days").alias("days")).groupBy("stretch", "days").agg(F.count("*").alias("n"))
    active = lambda place: F.call_function("getbit", "days", place.cast("int")) == 1
    bases = bitmaps.select("*", F.explode(F.sequence(F.lit(0), F.lit(stretch - 1))).alias("base")).where(active(F.col("base")))
    pairs = bases.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("later")).where(active(F.col("base") + F.col("later")))
    day = lambda offset: F.date_from_unix_date((F.col("stretch") * stretch + offset).cast("int"))
    counts = pairs.groupBy("stretch", "base", "later").agg(F.sum("n").alias("users"))
    return counts.select(day(F.col("base")).alias("base_day"), day(F.col("base") + F.col("later")).alias("active_day"), "users")


def retention_of_days(active_days: DataFrame, horizon: int = 7) -> DataFrame:
    """Retention from rows of ``user_id`` and ``d``, an active day as days since 1970-01-01; repeats don't matter.

    Horizons too long for a bitmap are counted from sets of days.
    """
    if 0 <= horizon <= _BITS // 2:
        return _pairs_from_bitmaps(active_days, horizon)
    days = F.array_sort(F.collect_set(F.date_from_unix_date(F.col("d").cast("int"))))
    return retention_from_day_sets(active_days.groupBy("user_id").agg(days.alias("days")), horizon)


def user_retention(ev: DataFrame, horizon: int = 7) -> DataFrame:
    """Of the users active on each base day, how many are active 0..horizon days later.

    The cohort is everyone active on the base day; zero cells have no row.
    """
    return retention_of_days(user_events(ev).select("user_id", epoch_day("ts_ms").alias("d")), horizon)


def retention_for_base_days(ev: DataFrame, base_days: list[dt.date], horizon: int = 7) -> DataFrame:
    """Retention rows of the given base days only.

    Reads just the activity from the first base day to the last base day plus
    the horizon, expressed as a range on ``ts_ms`` that reaches the Parquet
    reader.
    """
    if not base_days:
        raise ValueError("no base days given")
    lo, hi = min(base_days), max(base_days) + dt.timedelta(days=horizon)
    window = ev.where(ts_range_for_days("ts_ms", lo, hi))
    return user_retention(window, horizon).where(F.col("base_day").isin(sorted(set(base_days))))


def active_days_window(ev: DataFrame, day: dt.date, lookback: int = 7, ahead: int = 7) -> DataFrame:
    """Each user's ascending active days from ``day - lookback`` to ``day + ahead``."""
    lo, hi = day - dt.timedelta(days=lookback), day + dt.timedelta(days=ahead)
    window = user_events(ev.where(ts_range_for_days("ts_ms", lo, hi)))
    return (
        window.select("user_id", utc_day("ts_ms").alias("day"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("day")).alias("active_days"))
    )


def new_vs_returning_daily(ev: DataFrame) -> DataFrame:
    """Per day, users whose first day it is versus users seen on an earlier day."""
    sets = user_day_sets(ev)
    per = sets.select(F.col("days")[0].alias("first"), F.explode("days").alias("day"))
    return per.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first")).alias("returning_users"),
    )


def first_visit_cohort_retention(ev: DataFrame, horizon: int = 7) -> DataFrame:
    """Users of each first-day cohort active ``day_offset`` days after their first day."""
    sets = user_day_sets(ev)
    per = sets.select(
        F.col("days")[0].alias("cohort_day"),
        F.explode(F.filter("days", lambda d: d <= F.date_add(F.col("days")[0], horizon))).alias("day"),
    )
    return (
        per.select("cohort_day", F.date_diff("day", "cohort_day").cast("int").alias("day_offset"))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def rolling_active_users(ev: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """dau, wau and mau on windows of 1, ``week`` and ``month`` days ending each active day.

    A user counts towards target day t when some active day lies in
    [t - n + 1, t]; the covered targets of one user are the union of such
    ranges, computed inside the user's day array, so each user contributes
    one row per covered day.
    """
    sets = user_day_sets(ev)

    def covered(n: int):
        return F.array_distinct(F.flatten(F.transform("days", lambda d: F.sequence(d, F.date_add(d, n - 1)))))

    dau = sets.select(F.explode("days").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    wau = sets.select(F.explode(covered(week)).alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("wau"))
    mau = sets.select(F.explode(covered(month)).alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("mau"))
    return dau.join(wau, "day").join(mau, "day").select("day", "dau", "wau", "mau")


def weekly_user_growth(ev: DataFrame) -> DataFrame:
    """Active users per week (from Monday): new, retained from the week before, resurrected; and those lost since it."""
    monday = F.date_sub("day", F.weekday("day"))
    weeks = user_days(ev).select("user_id", monday.alias("week_start")).distinct()
    before = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    gap = F.datediff("week_start", "before")
    counts = weeks.withColumn("before", before).groupBy("week_start").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(gap == 7).alias("retained"),
        F.count_if(gap > 7).alias("resurrected"),
    )
    # One row per week is left, so a window over all of them is small.
    by_week = Window.orderBy("week_start")
    follows = F.datediff("week_start", F.lag("week_start").over(by_week)) == 7
    lost = F.when(follows, F.lag("active").over(by_week) - F.col("retained")).otherwise(0)
    return counts.withColumn("lost", lost)
