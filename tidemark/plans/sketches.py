"""Approximate jobs: sketch-based distinct users, quantiles, heavy hitters and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import sketches as S
from tidemark.sources.tables import read_web_events


def approx_daily_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views and HyperLogLog distinct visitors per day."""
    return S.approx_daily_uv(read_web_events(spark, tables_dir))


def approx_page_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views and HyperLogLog distinct users per page and day."""
    return S.approx_page_uv(read_web_events(spark, tables_dir))


def approx_duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KLL median, 90th and 99th percentile dwell time per page."""
    return S.approx_duration_quantiles(read_web_events(spark, tables_dir))


def approx_top_pages_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Pages holding at least one percent of a day's views."""
    return S.approx_top_pages(read_web_events(spark, tables_dir), share)


def approx_rolling_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly active users from unions of daily HLL sketches."""
    return S.approx_rolling_uv(read_web_events(spark, tables_dir))


def approx_retention_job(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Base-day retention from intersections of daily Theta sketches."""
    return S.approx_retention(read_web_events(spark, tables_dir), horizon)
