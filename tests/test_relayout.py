"""Re-filing raw log lines under event days keeps every decoded event and quarantines the rest."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pytest

from brute_decode import decode_line
from tidemark.plans.pipeline import log_relayout

LO, HI = -62135596800000, 253402300800000


def _folder_day(path):
    m = re.search(r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$", path)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relayout_matches_brute_force(spark, data_root, folder):
    lines = spark.read.parquet(os.path.join(data_root, folder, "log_lines.parquet"))
    out = tempfile.mkdtemp(prefix="relayout-")
    got = {r["day"]: (r["events"], r["moved"]) for r in log_relayout(spark, lines, f"{out}/events", f"{out}/quarantine").collect()}
    events, moved, errors, untimed = Counter(), Counter(), 0, []
    for r in lines.collect():
        kind, fields = decode_line(r["line"])
        if kind == "error":
            errors += 1
        if kind != "event":
            continue
        if fields["ts_ms"] is None or not LO <= fields["ts_ms"] < HI:
            untimed.append((r["path"], r["line_no"], r["line"]))
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=fields["ts_ms"] // 86_400_000)
        events[day] += 1
        moved[day] += _folder_day(r["path"]) != day
    assert got == {d: (n, moved[d]) for d, n in events.items()}
    kept = spark.read.parquet(f"{out}/quarantine").collect()
    assert Counter((r["path"], r["line_no"], r["text"]) for r in kept if r["reason"] == "no usable time") == Counter(untimed)
    assert untimed and len(kept) == errors + len(untimed)
