"""Daily runs over log folders, and erasure of a user, with what they leave behind."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brute_decode import decode_line
from oracle import rows_of
from tidemark.operators.copages import also_viewed_pages
from tidemark.operators.refresh import TABLES, build_tables, read_result
from tidemark.plans.pipeline import log_parse_job
from tidemark.sources import versions
from tidemark.sources.tables import EVENT_FIELDS

DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)


def _decoded(lines):
    """(path, fields) of every line that decodes."""
    for r in lines.collect():
        kind, fields = decode_line(r["line"])
        if kind == "event":
            yield r["path"], fields


def _usable_day(ms):
    return EPOCH + dt.timedelta(days=ms // DAY_MS) if ms is not None and -62135596800000 <= ms < 253402300800000 else None


def _state(spark, warehouse):
    return {t: Counter(rows_of(read_result(spark, warehouse, t))) for t in TABLES}


def test_long_sessions_are_split_without_losing_pairs(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "odd", "web_events.parquet"))
    assert Counter(rows_of(also_viewed_pages(events, 10, block=2))) == Counter(rows_of(also_viewed_pages(events, 10)))


def test_parsing_writes_quarantine_and_counts(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    kinds = Counter(decode_line(r["line"])[0] for r in lines.collect())
    parsed = log_parse_job(spark, tables, str(tmp_path / "w"))
    assert parsed.columns == ["path", "line_no", *EVENT_FIELDS] and parsed.count() == kinds["event"]
    bad = spark.read.parquet(str(tmp_path / "w" / "quarantine"))
    assert {"path", "line_no", "text", "reason"} <= set(bad.columns) and bad.count() == kinds["error"]
    counts = spark.read.parquet(str(tmp_path / "w" / "line_counts")).first().asDict()
    assert counts == {"input_lines": lines.count(), "blank_lines": kinds["blank"], "parse_errors": kinds["error"], "parsed": kinds["event"]}
