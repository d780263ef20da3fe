"""Pages seen together in sessions.

A session's pages are dealt into blocks of about ``BLOCK``. Each page meets each block
of its session in one row, so the pairs of a session with thousands of pages are made
by many tasks, which count them before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.events import user_events
from tidemark.operators.sessions import GAP_MS, session_buckets

BLOCK = 200


def session_pages(ev: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The distinct pages of every session: user_id, session_start_ms, page_url."""
    rows = user_events(ev).select("user_id", "ts_ms", "page_url")
    buckets = session_buckets(rows, F.collect_set("page_url").alias("pages"), gap_ms=gap_ms)
    return buckets.select("user_id", "session_start_ms", F.explode("pages").alias("page_url")).distinct()


def also_viewed_pages(ev: DataFrame, limit: int = 10, block: int = BLOCK) -> DataFrame:
    """For every page the ``limit`` other pages that most sessions share with it, ties by code point."""
    session = ["user_id", "session_start_ms"]
    pages = session_pages(ev).checkpoint()
    blocks = pages.groupBy(*session).agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = pages.join(blocks.where("blocks > 1"), session, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("page_url"), F.col("blocks"))
    others = dealt.groupBy(*session, own.alias("block")).agg(F.collect_list("page_url").alias("others"))
    meets = dealt.select(*session, "page_url", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = meets.join(others, [*session, "block"]).select("page_url", F.explode("others").alias("other_page"))
    together = pairs.where("page_url != other_page").groupBy("page_url", "other_page").agg(F.count("*").alias("sessions"))
    place = F.row_number().over(Window.partitionBy("page_url").orderBy(F.desc("sessions"), "other_page"))
    best = together.withColumn("rank", place).where(F.col("rank") <= limit)
    totals = pages.groupBy("page_url").agg(F.count("*").alias("total"))
    return best.join(totals, "page_url").select(
        "page_url", "rank", "other_page", "sessions", (F.col("sessions") / F.col("total")).alias("share")
    )
