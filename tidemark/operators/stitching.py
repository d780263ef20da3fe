"""Giving anonymous events to the visitor seen on the same client around that time.

A client is an address with a client software string. An anonymous event is matched if
exactly one known visitor used its client within ``window_ms`` before or after it. No
event is paired with another: per client, the times at which visitors were seen are put
in order, and each carries the time at which the next other visitor appears. The first
such time in an event's window then tells whether there is none, one or several.

Clients are cut into stretches of time, and what was seen near an edge is copied to the
neighbour, so a client that sends much of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank
from tidemark.functions.time import MAX_TS_MS, MIN_TS_MS, floor_div, usable_time, utc_day
from tidemark.operators.sessions import GAP_MS

#: Length of a stretch in windows: a quarter of the seen times are copied to a neighbour.
STRETCH = 8

MATCHED, AMBIGUOUS, UNMATCHED = "matched", "ambiguous", "unmatched"


def stitch_visitors(ev: DataFrame, window_ms: int = GAP_MS) -> DataFrame:
    """``ev`` with matched anonymous events given their visitor, and the column ``stitching``.

    It is ``matched``, ``ambiguous`` or ``unmatched`` for anonymous events, null for others,
    which stay unchanged. Events without address, software string or usable time are unmatched.
    """
    if window_ms < 0:
        raise ValueError("window_ms must not be negative")
    width = STRETCH * max(window_ms, 1)
    client = ["ip_address", "user_agent"]
    anonymous = F.coalesce(is_blank("user_id"), F.lit(True))
    placed = F.col("ip_address").isNotNull() & F.col("user_agent").isNotNull()
    within_years = F.col("ts_ms").between(MIN_TS_MS - window_ms, MAX_TS_MS + window_ms)

    seen = ev.where(~anonymous & placed & within_years).select(*client, "ts_ms", "user_id")
    edges = F.array_distinct(F.array(*[floor_div(F.col("ts_ms") + shift, width) for shift in (-window_ms, 0, window_ms)]))
    key = [*client, "stretch"]
    times = seen.withColumn("stretch", F.explode(edges)).groupBy(*key, "ts_ms").agg(F.min("user_id").alias("visitor"), F.max("user_id").alias("other"))
    backwards = Window.partitionBy(*key).orderBy(F.desc("ts_ms"))
    following = F.lag(F.struct("ts_ms", "visitor", "other")).over(backwards)
    changes = (following["visitor"] != F.col("visitor")) | (following["other"] != F.col("visitor"))
    times = times.withColumn("change_ms", F.when(F.col("visitor") != F.col("other"), F.col("ts_ms")).when(changes, following["ts_ms"]))
    running = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("change_ms", F.last("change_ms", ignorenulls=True).over(running))

    searched = anonymous & placed & usable_time("ts_ms")
    row = F.struct(*[F.col(f"`{c}`") for c in ev.columns]).alias("row")
    events = ev.where(searched).select(*client, floor_div(F.col("ts_ms"), width).alias("stretch"), (F.col("ts_ms") - window_ms).alias("from_ms"), row)
    marks = times.select(*key, F.col("ts_ms").alias("from_ms"), F.struct("ts_ms", "visitor", "change_ms").alias("seen"))
    # Of equal times, what was seen comes first, so that an event finds it.
    order = Window.partitionBy(*key).orderBy(F.desc("from_ms"), F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.unionByName(events, allowMissingColumns=True).withColumn("seen", F.last("seen", ignorenulls=True).over(order)).where("row IS NOT NULL")
    until = F.col("row.ts_ms") + window_ms
    outcome = (
        F.when(F.col("seen").isNull() | (F.col("seen.ts_ms") > until), UNMATCHED)
        .when(F.col("seen.change_ms") <= until, AMBIGUOUS)
        .otherwise(MATCHED)
    )
    found = found.select("row", "seen", outcome.alias("stitching"))
    given = F.when(F.col("stitching") == MATCHED, F.col("seen.visitor")).otherwise(F.col("row.user_id"))
    stitched = found.select(*[given.alias(c) if c == "user_id" else F.col("row")[c].alias(c) for c in ev.columns], "stitching")
    others = ev.where(~F.coalesce(searched, F.lit(False))).withColumn("stitching", F.when(anonymous, UNMATCHED))
    return stitched.unionByName(others)


def stitching_by_day(stitched: DataFrame) -> DataFrame:
    """Anonymous events per UTC day by outcome, and the visitors that matched ones were given to."""
    outcome = F.col("stitching")
    return (
        stitched.where(outcome.isNotNull())
        .groupBy(utc_day("ts_ms").alias("day"))
        .agg(
            F.count("*").alias("anonymous"),
            *[F.count_if(outcome == name).alias(name) for name in (MATCHED, AMBIGUOUS, UNMATCHED)],
            F.count_distinct(F.when(outcome == MATCHED, F.col("user_id"))).alias("matched_users"),
        )
    )
