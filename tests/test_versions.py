"""Tables replaced by partitions: readers always see a whole version, and only touched partitions are rewritten."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import versions

D = [dt.date(2025, 3, k) for k in range(1, 5)]
SCHEMA = "day date, page string, pv long"


def _rows(spark, path, values=None):
    return sorted((tuple(r) for r in versions.read(spark, path, values).collect()), key=str)


def _files(spark, path):
    return set(versions.read(spark, path).inputFiles())


def test_replace_merge_and_remove(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "pages")
    assert not versions.exists(spark, path)
    with pytest.raises(FileNotFoundError):
        versions.read(spark, path)
    first = [(D[0], "a", 1), (D[0], "b", 2), (D[1], "a", 3), (None, "x", 4)]
    versions.replace(spark.createDataFrame(first, SCHEMA), path, "day")
    assert _rows(spark, path) == sorted(first, key=str)
    before, running = _files(spark, path), versions.read(spark, path)

    fresh = spark.createDataFrame([(D[0], "b", 20), (D[2], "c", 5)], SCHEMA)
    publish = versions._publish
    seen = []
    monkeypatch.setattr(versions, "_publish", lambda *a: (seen.append(_rows(spark, path)), publish(*a)))
    versions.merge(fresh, path, ["day", "page"], "day")
    merged = [(D[0], "a", 1), (D[0], "b", 20), (D[1], "a", 3), (D[2], "c", 5), (None, "x", 4)]
    assert seen == [sorted(first, key=str)] and _rows(spark, path) == sorted(merged, key=str)
    assert len(before & _files(spark, path)) == 2  # the other day and the rows without one
    versions.merge(fresh, path, ["day", "page"], "day")
    assert _rows(spark, path) == sorted(merged, key=str)
    assert sorted((tuple(r) for r in running.collect()), key=str) == sorted(first, key=str)

    versions.replace(spark.createDataFrame([], SCHEMA), path, "day", [str(D[0])])
    assert _rows(spark, path, [str(D[0]), str(D[1])]) == [(D[1], "a", 3)]
    with pytest.raises(ValueError):
        versions.replace(fresh, path, "day", [str(D[0])])
    assert _rows(spark, path) == sorted(merged[2:], key=str)

    assert versions.remove_replaced(spark, path) == []
    assert _rows(spark, path) == sorted(merged[2:], key=str)
    stored = {f for f in (tmp_path / "pages" / "data").rglob("*.parquet")}
    assert len(stored) == 3
    versions.replace(spark.createDataFrame([], SCHEMA), path, "day", [str(D[1])])
    monkeypatch.setattr(versions, "_written_here", set())
    left = versions.remove_replaced(spark, path)
    assert len(left) == 1 and {f for f in (tmp_path / "pages" / "data").rglob("*.parquet")} == stored


def test_days_of_wrong_clocks_share_a_folder(spark, tmp_path):
    path, old = str(tmp_path / "log"), [dt.date(1950, 1, 1) + dt.timedelta(days=40 * k) for k in range(20)]
    rows = [(d, "a", k) for k, d in enumerate([*old, *D])]
    versions.replace(spark.createDataFrame(rows, SCHEMA), path, "day")
    assert len(_files(spark, path)) == 1 + len(D)
    versions.replace(spark.createDataFrame([(old[0], "b", 9)], SCHEMA), path, "day", [str(old[0]), str(old[1])])
    expected = sorted([(old[0], "b", 9), *rows[2:]], key=str)
    assert _rows(spark, path) == expected and _rows(spark, path, [str(old[0])]) == [(old[0], "b", 9)]
    versions.rewrite_shared(spark, path)
    versions.remove_replaced(spark, path)
    assert _rows(spark, path) == expected
    assert sum(1 for _ in (tmp_path / "log" / "data").rglob("*.parquet")) == 1 + len(D)
