"""Refreshing days: choosing their rows, and counting and writing the result tables."""

from __future__ import annotations

import datetime as dt
import threading

from tidemark.operators import refresh
from tidemark.operators.refresh import TABLES, _days_predicate
from tidemark.operators.retention import user_retention
from tidemark.sources.tables import WEB_EVENT_SCHEMA

FIRST = dt.date(1970, 1, 1)


def test_scattered_days_need_few_comparisons(spark):
    numbers = [*range(20_000, 20_090), *range(-30_000, 30_000, 301)]
    days = sorted({FIRST + dt.timedelta(days=n) for n in numbers})
    chosen = _days_predicate(days)
    assert str(chosen).count("ts_ms") < 30
    rows = spark.range(-30_010, 30_010).selectExpr("id", "id * 86400000 + 86399999 AS ts_ms").where(chosen)
    assert {r["id"] for r in rows.collect()} == set(numbers)


def _visits(spark, visits):
    # Made-up page views as (user, day number).
    rows = [(user, "page_view", "/cart", None, None, None, day * 86_400_000, 10, 0) for user, day in visits]
    return spark.createDataFrame(rows, WEB_EVENT_SCHEMA)


def test_result_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    all_started, replace = threading.Barrier(len(TABLES), timeout=60), refresh.versions.replace

    def wait_and_replace(*args, **kwargs):
        all_started.wait()  # breaks if one table is written before the next is begun
        return replace(*args, **kwargs)

    monkeypatch.setattr(refresh.versions, "replace", wait_and_replace)
    events = _visits(spark, [("a", 20_000), ("a", 20_001)])
    refresh.build_tables(events, str(tmp_path))
    refresh.refresh_days(spark, events, str(tmp_path), [FIRST + dt.timedelta(days=20_000)])
    found = [refresh.read_result(spark, str(tmp_path), table).count() for table in TABLES]
    assert found == [2, 2, 2, 6, 3]  # /cart is the third step


def test_retention_adds_up_events_before_spreading_them(spark, capsys):
    visits = {(f"u{i % 7}", 19_900 + i * i % 211) for i in range(300)} | {("old", -57), ("old", -50), ("old", 0)}
    for horizon in (0, 7, 31):
        counted = user_retention(_visits(spark, [*visits] * 2), horizon)
        counted.explain()
        plan = capsys.readouterr().out
        assert plan.rindex("HashAggregate") > plan.rindex("Generate")  # the lower in the plan, the earlier
        expected = {}
        for user, base in visits:
            for later in range(horizon + 1):
                if (user, base + later) in visits:
                    expected[base, base + later] = expected.get((base, base + later), 0) + 1
        number = lambda day: (day - FIRST).days
        assert {(number(r["base_day"]), number(r["active_day"])): r["users"] for r in counted.collect()} == expected
