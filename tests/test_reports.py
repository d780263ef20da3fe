"""Reports from stored tables, result tables by local time, and events given to visitors."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from oracle import rows_of
from tidemark.operators.events import in_zone
from tidemark.operators.refresh import build_tables, keyed_rows, read_result
from tidemark.operators.stitching import stitch_visitors
from tidemark.operators.traffic import daily_stats, hourly_stats
from tidemark.sources import versions
from tidemark.sources.tables import WEB_EVENT_FIELDS, WEB_EVENT_SCHEMA, read_web_events


def test_local_tables_replace_earlier_ones(spark, data_root, tmp_path):
    events, warehouse = read_web_events(spark, os.path.join(data_root, "odd")), str(tmp_path)
    for tz in ("America/St_Johns", "Asia/Kathmandu"):
        local = in_zone(events, tz)
        assert Counter(rows_of(daily_stats(local))) == Counter(rows_of(daily_stats(events, tz)))
        assert Counter(rows_of(hourly_stats(local))) == Counter(rows_of(hourly_stats(events, tz)))
        build_tables(events, warehouse, tz=tz)
    once = Counter(rows_of(keyed_rows(spark, warehouse)))
    build_tables(events, warehouse, tz=tz)
    assert Counter(rows_of(keyed_rows(spark, warehouse))) == once
    assert max(Counter(r[:2] for r in once).values()) == 1
    assert Counter(rows_of(read_result(spark, warehouse, "daily_stats"))) == Counter(rows_of(daily_stats(events, tz)))


def _brute_force(rows, window_ms):
    """The log after stitching, by comparing every anonymous row with all others."""
    user, ip, agent, ts = (WEB_EVENT_FIELDS.index(c) for c in ("user_id", "ip_address", "user_agent", "ts_ms"))
    known = lambda r: r[user] is not None and any(c > " " for c in r[user])
    out = []
    for r in rows:
        near = set()
        if not known(r) and None not in (r[ip], r[agent], r[ts]) and -62135596800000 <= r[ts] < 253402300800000:
            near = {k[user] for k in rows if known(k) and k[ip] == r[ip] and k[agent] == r[agent] and k[ts] is not None and abs(k[ts] - r[ts]) <= window_ms}
        status = None if known(r) else ("unmatched", "matched", "ambiguous")[min(len(near), 2)]
        out.append((*(min(near) if i == user and status == "matched" else v for i, v in enumerate(r)), status))
    return Counter(out)


def test_stitched_events_equal_brute_force(spark):
    # Made-up events of few clients, close enough for windows to touch, overlap and end at stretch edges.
    users = ["u1", None, "u2", " ", "u1", "\t", None, "U1"]
    rows = [
        (users[i * 31 // 7 % 8], "click", f"/p{i}", None, ["10.0.0.1", "10.0.0.2", None][i % 7 % 3], "agent" if i % 11 else None, (i * 7919 % 500) * 10 - 2000, None, i)
        for i in range(400)
    ]
    rows += [(None, "click", None, None, "10.0.0.1", "agent", t, None, 0) for t in (None, 1 << 62, -(1 << 62))] * 2
    rows += [("u9", "click", None, None, "10.0.0.9", "agent", t, None, 0) for t in (0, 1 << 62)] + [(None, "click", None, None, "10.0.0.9", "agent", 50, None, 0)]
    events = spark.createDataFrame(rows, WEB_EVENT_SCHEMA)
    for window_ms in (0, 10, 100):
        expected = _brute_force(rows, window_ms)
        assert Counter(rows_of(stitch_visitors(events, window_ms))) == expected
    assert {r[-1] for r in _brute_force(rows, 10)} == {None, "matched", "ambiguous", "unmatched"}
    assert stitch_visitors(events.limit(0)).count() == 0


def test_local_times_are_worked_out_once(spark, tmp_path, monkeypatch):
    row = ("u1", "click", "/home", None, None, None, 1_741_000_000_000, 5, 1_741_000_000_000)  # made up for the test
    plans = []
    monkeypatch.setattr(versions, "replace", lambda df, *args, **options: plans.append(df._jdf.queryExecution().toString()))
    build_tables(spark.createDataFrame([row], WEB_EVENT_SCHEMA), str(tmp_path), tz="Asia/Kathmandu")
    assert len(plans) == 5 and all("InMemoryTableScan" in plan for plan in plans)
