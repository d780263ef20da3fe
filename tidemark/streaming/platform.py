"""The whole platform on a stream of posted requests.

One query decodes each request once, lands accepted events in the log by event day,
records rejections, and keeps all five result tables current. It replaces what a
repeated batch wrote, so a stop loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.funnel import DEFAULT_STEPS
from tidemark.operators.refresh import TABLES, read_result
from tidemark.streaming.ingest import start_payload_ingest
from tidemark.streaming.refresh import DayRefresher


def start_platform(
    payloads: DataFrame, warehouse: str, checkpoints: str, horizon: int = 7, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start ingest (``log`` and ``rejects`` in the warehouse) and all five result tables; returns the running queries."""
    tables = DayRefresher(warehouse, TABLES, horizon)
    return [start_payload_ingest(payloads, f"{warehouse}/log", f"{warehouse}/rejects", f"{checkpoints}/landing", trigger, tables)]


def read_day_overview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per day: events, users, mean dwell time, pages, and users who came as far as the last funnel step."""
    pages = read_result(spark, warehouse, "page_stats").groupBy("day").agg(F.count("*").alias("pages"))
    buyers = read_result(spark, warehouse, "funnel_stats").where(F.col("step") == len(DEFAULT_STEPS) - 1)
    rows = read_result(spark, warehouse, "daily_stats").join(pages, "day", "left")
    rows = rows.join(buyers.select("day", F.col("users").alias("checkout_users")), "day", "left")
    return rows.select("day", "pv", "uv", "avg_duration", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("pages", "checkout_users")))
