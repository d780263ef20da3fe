"""The dashboard row agrees with the single-purpose day jobs."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F
from tidemark.plans import behaviour, dashboard, traffic


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bundle_parts_match_day_jobs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    row = dashboard.dashboard_day_bundle_job(spark, tables, "2025-04-01").collect()
    assert len(row) == 1
    row = row[0]
    daily = traffic.daily_lookup_job(spark, tables, "2025-04-01").collect()
    assert (row["daily"] and tuple(row["daily"])) == (daily and tuple(daily[0])[1:] or None)
    hourly = [(r["hour"], r["pv"], r["uv"]) for r in traffic.hourly_profile_job(spark, tables, "2025-04-01").collect()]
    assert [tuple(h) for h in (row["hourly"] or [])] == hourly
    top = traffic.top_pages_job(spark, tables).where(F.col("day") == F.lit("2025-04-01")).orderBy("rank").collect()
    assert [(t["rank"], t["page_url"], t["pv"]) for t in (row["top_pages"] or [])] == [(t["rank"], t["page_url"], t["pv"]) for t in top]
    funnel = [tuple(r) for r in behaviour.funnel_report_job(spark, tables, "2025-04-01").collect()]
    assert [tuple(f) for f in (row["funnel"] or [])] == funnel
    ret = [(r["active_day"], r["users"]) for r in behaviour.retention_summary_job(spark, tables, "2025-04-01").collect()]
    assert [tuple(r) for r in (row["retention"] or [])] == ret
