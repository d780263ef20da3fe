"""Approximate traffic metrics from mergeable sketches.

Distinct users come from HyperLogLog (``approx_count_distinct`` inside one
aggregate, ``hll_sketch_agg`` where daily summaries are stored and merged
later); base-day retention from Theta sketches, whose intersections estimate
the users two days share; dwell-time quantiles from KLL sketches. Every
sketch is built by a partial aggregate on the map side, so a shuffle moves
one small summary per key and map task, never the users themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.events import page_events, user_events

# Relative standard deviation of the HyperLogLog++ counts: 1% keeps every
# estimate well inside a 5% bound.
UV_RSD = 0.01
# log2 of the HLL sketch buckets kept per day: 2^14 buckets, about 0.8% error.
HLL_LG_K = 14
# log2 of the Theta sketch entries kept per day.
THETA_LG_K = 14
# KLL accuracy parameter: normalised rank error about 0.3% at k = 1000.
KLL_K = 1000
# Salt buckets for the per-page quantile sketches, so that a page holding a
# large share of all rows is sketched by many tasks before one merge.
QUANTILE_SALTS = 64


def _user_key():
    """A 64-bit hash of user_id as the sketch item.

    The sketch libraries skip empty strings, but a blank user id is a user
    of its own here; its hash is an ordinary item.
    """
    return F.xxhash64("user_id")


def approx_daily_uv(ev: DataFrame, rsd: float = UV_RSD) -> DataFrame:
    """Exact pv and estimated distinct users per UTC day."""
    return (
        user_events(ev)
        .select(utc_day("ts_ms").alias("day"), "user_id")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_id", rsd).alias("uv_estimate"))
    )


def approx_page_uv(ev: DataFrame, rsd: float = UV_RSD) -> DataFrame:
    """Exact pv and estimated distinct non-null users per (day, page_url)."""
    return (
        page_events(ev)
        .select(utc_day("ts_ms").alias("day"), "page_url", "user_id")
        .groupBy("day", "page_url")
        .agg(F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
    )


def approx_duration_quantiles(ev: DataFrame, k: int = KLL_K, salts: int = QUANTILE_SALTS) -> DataFrame:
    """Known-duration count and KLL estimates of the 50th, 90th and 99th percentile per page.

    Sketches are first built per (page, salt bucket), the bucket being the
    input partition modulo ``salts``, and then merged per page, so no single
    task merges the sketches of every map task for a hot page.
    """
    d = F.col("duration_ms")
    rows = page_events(ev).where(d >= F.lit(0)).select("page_url", d.alias("d"))
    salt = F.pmod(F.spark_partition_id(), F.lit(salts))
    partial = rows.groupBy("page_url", salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_bigint("d", k).alias("_sk")
    )
    merged = partial.groupBy("page_url").agg(F.sum("_n").alias("known"), F.kll_merge_agg_bigint("_sk", k).alias("_sk"))

    def q(p: float):
        return F.kll_sketch_get_quantile_bigint("_sk", F.lit(p))

    return merged.select("page_url", "known", q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"))


def approx_top_pages(ev: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of a day's views, with their view counts.

    Counts come from a partial aggregate per (day, page) and are exact, so
    the estimate carries no error; the day's total N is aggregated the same
    way and joined back on the day.
    """
    rows = page_events(ev).select(utc_day("ts_ms").alias("day"), "page_url")
    per_page = rows.groupBy("day", "page_url").agg(F.count(F.lit(1)).alias("pv_estimate"))
    totals = per_page.groupBy("day").agg(F.sum("pv_estimate").alias("_n"))
    return (
        per_page.join(totals, "day")
        .where(F.col("pv_estimate") >= F.lit(share) * F.col("_n"))
        .select("day", "page_url", "pv_estimate")
    )


def daily_user_hll(ev: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of the distinct users of each UTC day: (day, sketch)."""
    return (
        user_events(ev)
        .select(utc_day("ts_ms").alias("day"), "user_id")
        .groupBy("day")
        .agg(F.hll_sketch_agg(_user_key(), lg_k).alias("sketch"))
    )


def approx_rolling_uv(ev: DataFrame, week: int = 7, month: int = 30, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users over the ``week`` and ``month`` days ending on each active day.

    Each daily sketch is fanned out to the ``month`` window days it belongs
    to; the windows are then sketch unions. Only daily summaries move.
    """
    daily = daily_user_hll(ev, lg_k)
    offsets = F.explode(F.sequence(F.lit(0), F.lit(month - 1))).alias("_off")
    spread = daily.select("sketch", offsets, "day").select(
        F.date_add("day", F.col("_off")).alias("day"), "_off", "sketch"
    )
    windows = spread.groupBy("day").agg(
        F.hll_union_agg(F.when(F.col("_off") < F.lit(week), F.col("sketch")), True).alias("_wk"),
        F.hll_union_agg("sketch", True).alias("_mo"),
    )
    return windows.join(daily.select("day"), "day").select(
        "day",
        F.hll_sketch_estimate("_wk").alias("wau_estimate"),
        F.hll_sketch_estimate("_mo").alias("mau_estimate"),
    )


def daily_user_theta(ev: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """One Theta sketch of the distinct users of each UTC day: (day, sketch)."""
    return (
        user_events(ev)
        .select(utc_day("ts_ms").alias("day"), "user_id")
        .groupBy("day")
        .agg(F.theta_sketch_agg(_user_key(), lg_k).alias("sketch"))
    )


def approx_retention(ev: DataFrame, horizon: int = 7, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated users active on both a base day and each of the next ``horizon`` days.

    Works from one Theta sketch per day: the pair (base, base + n) is the
    estimate of the intersection of the two sketches. Columns: base_day,
    active_day, day_offset, base_users, users (estimated) and rate. Pairs
    whose estimate is zero have no row.
    """
    daily = daily_user_theta(ev, lg_k)
    base = daily.select(
        F.col("day").alias("base_day"),
        F.col("sketch").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset"),
    ).withColumn("active_day", F.date_add("base_day", F.col("day_offset")))
    active = daily.select(F.col("day").alias("active_day"), F.col("sketch").alias("_a"))
    pairs = base.join(active, "active_day")
    est = F.theta_sketch_estimate(F.theta_intersection("_b", "_a"))
    out = pairs.select(
        "base_day",
        "active_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.theta_sketch_estimate("_b").alias("base_users"),
        est.alias("users"),
    )
    rate = F.col("users").cast("double") / F.col("base_users").cast("double")
    return out.where(F.col("users") > F.lit(0)).withColumn("rate", rate)
