"""Periods in which the collectors received nothing, and what late arrivals brought back of them.

Time is cut into slices as long as the shortest gap that counts. A gap never lies
within one slice, so the first and last arrival of every slice are enough to find all
gaps. There is one such row per slice of the period the table covers (about 50,000 a
year at ten minutes), however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div, usable_time


def arrival_gaps(ev: DataFrame, min_gap_ms: int) -> DataFrame:
    """Neighbouring arrivals more than ``min_gap_ms`` apart: gap_start_ms, gap_end_ms."""
    slices = ev.groupBy(floor_div(F.col("received_ms"), min_gap_ms).alias("slice")).agg(
        F.min("received_ms").alias("gap_end_ms"), F.max("received_ms").alias("last")
    )
    before = F.lag("last").over(Window.orderBy("slice"))
    return slices.select(before.alias("gap_start_ms"), "gap_end_ms").where(F.col("gap_end_ms") - F.col("gap_start_ms") > min_gap_ms)


def collector_outages(ev: DataFrame, min_gap_ms: int = 600_000) -> DataFrame:
    """One row per gap, with the events and users of that time that arrived after it.

    Events meet gaps by the slice they lie in, so no event is compared with all gaps.
    Those that arrived before the gap, from fast client clocks, are not counted.
    """
    if min_gap_ms < 1:
        raise ValueError("min_gap_ms must be at least 1")
    gaps = arrival_gaps(ev, min_gap_ms).checkpoint()
    slices = F.sequence(floor_div(F.col("gap_start_ms"), min_gap_ms), floor_div(F.col("gap_end_ms"), min_gap_ms))
    late = ev.where(usable_time("ts_ms") & (F.col("ts_ms") < F.col("received_ms")))
    late = late.select("user_id", "ts_ms", "received_ms", floor_div(F.col("ts_ms"), min_gap_ms).alias("slice"))
    within = (F.col("gap_start_ms") < F.col("ts_ms")) & (F.col("ts_ms") < F.col("gap_end_ms")) & (F.col("received_ms") >= F.col("gap_end_ms"))
    recovered = late.join(gaps.select("*", F.explode(slices).alias("slice")), "slice").where(within)
    per_user = recovered.groupBy("gap_start_ms", "user_id").agg(F.count("*").alias("events"))
    totals = per_user.groupBy("gap_start_ms").agg(F.sum("events").alias("events"), F.count("user_id").alias("users"))
    none = F.lit(0).cast("long")
    return gaps.join(totals, "gap_start_ms", "left").select(
        "gap_start_ms",
        "gap_end_ms",
        F.coalesce("events", none).alias("recovered_events"),
        F.coalesce("users", none).alias("recovered_users"),
    )
