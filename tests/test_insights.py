"""Graph and learned jobs against brute-force computations and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from tidemark.operators import graph as G
from tidemark.plans.sqlparts import EVENTS_CTE

EDGES_SQL = (
    EVENTS_CTE
    + """,
r AS (SELECT user_id, ts_ms, page_url FROM uev WHERE page_url IS NOT NULL),
o AS (
  SELECT user_id, ts_ms, page_url,
    lag(page_url) OVER (PARTITION BY user_id ORDER BY ts_ms, page_url) AS prev_page,
    lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, page_url) AS prev_ts
  FROM r
)
SELECT prev_page, page_url, count(*) FROM o
WHERE prev_page IS NOT NULL AND ts_ms - prev_ts <= 1800000 AND prev_page <> page_url
GROUP BY ALL
"""
)


def _power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for a, b, w in edges:
            nxt[idx[b]] += r[idx[a]] * w / out[idx[a]]
        dangling = r[out == 0].sum()
        nxt = (1 - damping) / n + damping * (nxt + dangling / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return {p: r[i] for p, i in idx.items()}


def test_page_rank_made_up_graph(spark):
    # A made-up graph with a dangling page and a cycle.
    rows = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "d", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, w long")
    got = {r["page_url"]: r["rank"] for r in G.page_rank(edges).collect()}
    want = _power_iteration(rows)
    for p, v in want.items():
        assert abs(got[p] - v) < 1e-9


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for u, ip in pairs:
        find(u)
        if ip in by_ip:
            a, b = find(u), find(by_ip[ip])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_ip[ip] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for members in groups.values():
        gid = min(members)
        for u in members:
            out[u] = (gid, len(members))
    return out


def test_shared_ip_chain(spark):
    # Made-up chain: u3-u2 share ip1, u2-u1 share ip2, u5 alone, u4-u5 share ip3.
    pairs = spark.createDataFrame(
        [("u3", "ip1"), ("u2", "ip1"), ("u2", "ip2"), ("u1", "ip2"), ("u5", "ip3"), ("u4", "ip3"), ("u6", "ip4")],
        "user_id string, ip_address string",
    )
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in G.connected_users(pairs).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u4": ("u4", 2), "u5": ("u4", 2), "u6": ("u6", 1)}


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(l for _, l in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)
