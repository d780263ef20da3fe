"""Sketch-based jobs stay inside their error bounds against exact DuckDB counts."""

from __future__ import annotations

import math
import os

import pytest

from oracle import duck
from tidemark.plans import sketches as SJ
from tidemark.plans.sqlparts import EVENTS_CTE

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_uv_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = duck(tables, EVENTS_CTE + "SELECT day, count(*), count(DISTINCT user_id) FROM uev GROUP BY day")
    got = {r["day"]: (r["pv"], r["uv_estimate"]) for r in SJ.approx_daily_uv_job(spark, tables).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for day, pv, uv in exact:
        assert got[day][0] == pv
        assert abs(got[day][1] - uv) <= 0.05 * uv


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_uv_within_bound(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = duck(tables, EVENTS_CTE + "SELECT day, page_url, count(*), count(DISTINCT user_id) FROM pev GROUP BY ALL")
    got = {(r["day"], r["page_url"]): (r["pv"], r["users_estimate"]) for r in SJ.approx_page_uv_job(spark, tables).collect()}
    assert len(got) == len(exact)
    for day, url, pv, users in exact:
        g = got[(day, url)]
        assert g[0] == pv
        assert abs(g[1] - users) <= max(0.05 * users, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles_rank_within_one_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = duck(
        tables,
        EVENTS_CTE + "SELECT page_url, list(duration_ms ORDER BY duration_ms) FROM pev WHERE duration_ms >= 0 GROUP BY page_url",
    )
    exact = dict(rows)
    got = SJ.approx_duration_quantiles_job(spark, tables).collect()
    assert {r["page_url"] for r in got} == set(exact)
    for r in got:
        values = exact[r["page_url"]]
        n = len(values)
        assert r["known"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = math.ceil(q * n)
            v = r[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= want <= hi + 0.01 * n, (r["page_url"], q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_pages_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = duck(tables, EVENTS_CTE + ", c AS (SELECT day, page_url, count(*) AS pv FROM pev GROUP BY ALL) SELECT day, page_url, pv, sum(pv) OVER (PARTITION BY day) FROM c")
    got = {(r["day"], r["page_url"]): r["pv_estimate"] for r in SJ.approx_top_pages_job(spark, tables).collect()}
    for day, url, pv, n in rows:
        if pv >= 0.01 * n:
            assert (day, url) in got
        if pv < 0.009 * n:
            assert (day, url) not in got
        if (day, url) in got:
            assert abs(got[(day, url)] - pv) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_uv_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sql = EVENTS_CTE + """, days AS (SELECT DISTINCT day FROM uev)
    SELECT d.day,
      (SELECT count(DISTINCT user_id) FROM uev u WHERE u.day BETWEEN d.day - 6 AND d.day),
      (SELECT count(DISTINCT user_id) FROM uev u WHERE u.day BETWEEN d.day - 29 AND d.day)
    FROM days d"""
    _, exact = duck(tables, sql)
    got = {r["day"]: (r["wau_estimate"], r["mau_estimate"]) for r in SJ.approx_rolling_uv_job(spark, tables).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for day, wau, mau in exact:
        assert abs(got[day][0] - wau) <= 0.05 * wau
        assert abs(got[day][1] - mau) <= 0.05 * mau


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_retention_close_to_exact(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sql = EVENTS_CTE + """, ud AS (SELECT DISTINCT user_id, day FROM uev)
    SELECT b.day, a.day, count(*) FROM ud b JOIN ud a ON a.user_id = b.user_id AND a.day BETWEEN b.day AND b.day + 7 GROUP BY ALL"""
    _, exact = duck(tables, sql)
    got = {(r["base_day"], r["active_day"]): r["users"] for r in SJ.approx_retention_job(spark, tables).collect()}
    # Below the sketch size intersections are exact.
    for b, a, users in exact:
        assert got.get((b, a)) == users
    assert len(got) == len(exact)
