"""The incremental day refresher: replays change nothing, late rows update only their own day."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

from tidemark.operators.refresh import TABLES, build_tables, read_result
from tidemark.sources.tables import WEB_EVENT_SCHEMA
from tidemark.streaming import ingest
from tidemark.streaming.refresh import DayRefresher

DAY = 86_400_000
D0 = 20_150 * DAY  # 2025-03-03 00:00 UTC


def _rows(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENT_SCHEMA)


def _table(spark, wh, name):
    return sorted(tuple(r) for r in read_result(spark, wh, name).collect())


def test_replay_and_late_rows(spark):
    wh = tempfile.mkdtemp(prefix="refresh-")
    refresher = DayRefresher(wh, ("daily_stats", "hourly_stats", "page_stats"))
    # Made-up events: two users on day 0, a repeated row, an anonymous page view and a row without a time.
    first = _rows(
        spark,
        [
            ("a", "page_view", "/home", None, None, None, D0 + 1000, 10, D0 + 2000),
            ("a", "page_view", "/home", None, None, None, D0 + 1000, 10, D0 + 2000),
            ("b", "click", "/cart", None, None, None, D0 + 3_600_000, -1, D0 + 3_600_500),
            (None, "page_view", "/home", None, None, None, D0 + 5000, 7, D0 + 6000),
            ("c", "page_view", "/home", None, None, None, None, 5, D0 + 7000),
        ],
    )
    refresher(first, 0)
    daily = _table(spark, wh, "daily_stats")
    assert daily == [(dt.date(2025, 3, 3), 3, 2, 10, 3)]
    refresher(first, 0)
    assert _table(spark, wh, "daily_stats") == daily
    # A later batch: user a again on day 0 (not a new visitor), user d on day 1.
    second = _rows(
        spark,
        [
            ("a", "page_view", "/cart", None, None, None, D0 + 9000, 30, D0 + 40 * DAY),
            ("d", "page_view", "/home", None, None, None, D0 + DAY + 1, 4, D0 + DAY + 2),
        ],
    )
    refresher(second, 1)
    refresher(second, 1)
    assert _table(spark, wh, "daily_stats") == [(dt.date(2025, 3, 3), 4, 2, 16, 4), (dt.date(2025, 3, 4), 1, 1, 4, 1)]
    pages = {(r["day"], r["page_url"]): (r["pv"], r["unique_users"]) for r in read_result(spark, wh, "page_stats").collect()}
    assert pages == {
        (dt.date(2025, 3, 3), "/home"): (3, 1),
        (dt.date(2025, 3, 3), "/cart"): (2, 2),
        (dt.date(2025, 3, 4), "/home"): (1, 1),
    }


def test_all_tables_after_late_rows_and_a_replay(spark, tmp_path):
    # Made-up events: "a" comes back a week later, then a late row of "b" on the first day and one in the year 1.
    row = lambda user, page, ts: (user, "page_view", page, None, None, None, ts, None, D0)
    batches = [
        [row("a", "/home", D0), row("a", "/checkout", D0 + 7 * DAY), row("b", "/cart", D0 + 7 * DAY)],
        [row("b", "/products", D0 + 5), row("c", None, -62_135_596_800_000), row("a", "/home", D0 + 3_600_000)],
    ]
    everything = [r for batch in batches for r in batch]
    refresher = DayRefresher(str(tmp_path / "stream"), TABLES)
    for number, batch in enumerate(batches):
        refresher(_rows(spark, batch), number)
        refresher(_rows(spark, batch), number)
    build_tables(_rows(spark, everything), str(tmp_path / "batch"))
    for table in TABLES:
        got = [sorted(map(str, _table(spark, str(tmp_path / folder), table))) for folder in ("stream", "batch")]
        assert got[0] == got[1], table


def test_repeats_land_once_without_streaming_state(spark, tmp_path):
    # Made-up rows; the second batch repeats one of the first, with nulls, and brings one that differs in case.
    first = [("a", "click", None, None, None, None, D0, None, D0 + 9), ("b", "click", "/x", None, None, None, None, 1, D0 + 9)]
    second = [first[0], first[1], ("A", "click", None, None, None, None, D0, None, D0 + 9), ("c", None, None, None, None, None, D0, None, D0 + 99)]
    log = str(tmp_path / "log")
    land = ingest.DedupLander(log)
    for number, batch in ((0, first * 2), (1, second), (1, second)):
        land(_rows(spark, batch), number)
    got = [tuple(r) for r in spark.read.parquet(log).select(*WEB_EVENT_SCHEMA.names).collect()]
    assert sorted(map(str, got)) == sorted(map(str, {*first, *second}))


def test_landed_requests_make_one_file_a_day(spark, tmp_path):
    # Made-up requests of one day, spread over four tasks.
    rows = [(i, "/api/logs/event", D0, f'{{"userId":"u{i}","timestamp":{D0 + i}}}') for i in range(40)]
    requests = spark.createDataFrame(rows, "request_id long, endpoint string, received_ms long, body string").repartition(4)
    ingest.PayloadLander(str(tmp_path / "log"), str(tmp_path / "rejects"))(requests, 0)
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 40 and len(log.inputFiles()) == 1


def test_tables_of_a_batch_are_replaced_side_by_side(spark, monkeypatch):
    tables = ("daily_stats", "hourly_stats", "funnel_stats", "page_stats", "user_retention")
    all_started, replace = threading.Barrier(len(tables), timeout=60), DayRefresher._replace

    def wait_and_replace(self, rows, table, days):
        all_started.wait()  # breaks if one table is written before the next is begun
        replace(self, rows, table, days)

    monkeypatch.setattr(DayRefresher, "_replace", wait_and_replace)
    wh = tempfile.mkdtemp(prefix="refresh-")
    # A made-up event.
    DayRefresher(wh, tables)(_rows(spark, [("a", "page_view", "/cart", None, None, None, D0 + 1, 10, D0 + 2)]), 0)
    assert [len(_table(spark, wh, name)) for name in tables] == [1, 1, 3, 1, 1]  # /cart is the third step


def test_quality_monitor_spreads_requests_before_decoding(spark, monkeypatch, capsys):
    plans, count = [], ingest.quality_by_hour

    def note_and_count(payloads):
        payloads.explain(True)
        plans.append(capsys.readouterr().out)
        return count(payloads)

    monkeypatch.setattr(ingest, "quality_by_hour", note_and_count)
    run = tempfile.mkdtemp(prefix="quality-")
    # Made-up requests in one file, which one task would read.
    rows = spark.range(40).selectExpr("id AS request_id", "'batch' AS endpoint", "id AS received_ms", "'[]' AS body")
    rows.coalesce(1).write.parquet(f"{run}/in/first")
    requests = spark.readStream.schema(rows.schema).parquet(f"{run}/in/*")
    ingest.start_quality_monitor(requests, f"{run}/quality", f"{run}/ckpt", {"availableNow": True}).awaitTermination()
    assert "RepartitionByExpression [request_id" in plans[0]
    assert [r["requests"] for r in ingest.versions.read(spark, f"{run}/quality").collect()] == [40]
