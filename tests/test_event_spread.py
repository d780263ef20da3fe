"""Jobs over all events keep what one task reads and holds small."""

from __future__ import annotations

from tidemark.operators import events
from tidemark.operators.sharing import shareable_log
from tidemark.sources.tables import WEB_EVENT_SCHEMA


def _rows(spark):
    # Made-up events, each of them twice.
    rows = [(f"u{i}", "view", "/a", None, None, "agent", i, 1, i) for i in range(60)]
    return spark.createDataFrame(rows * 2, WEB_EVENT_SCHEMA)


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 10, raising=False)
    for found in (events.dedup_events(_rows(spark)), events.duplicate_events(_rows(spark))):
        assert found.count() == 60
        assert found.rdd.getNumPartitions() == 13


def test_common_values_are_sent_to_the_rows(spark, capsys):
    shared = shareable_log(_rows(spark), "made up")
    shared.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {(r["event_type"], r["referrer_site"]) for r in shared.collect()} == {("view", None)}
