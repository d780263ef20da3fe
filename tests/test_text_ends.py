"""Text tests look at the whole text, whatever line ends Unicode knows; loops that do not settle say so."""

from __future__ import annotations

import pytest

from tidemark.functions.text import is_blank, trim_low
from tidemark.operators.graph import connected_users


def test_only_low_characters_are_blank(spark):
    texts = ["", " \t\n", "\u0085", "\u2028", " \u2028"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    rows = df.select("k", is_blank("t").alias("blank"), trim_low("t").alias("trimmed")).orderBy("k").collect()
    assert [r.blank for r in rows] == [True, True, False, False, False]
    assert [r.trimmed for r in rows] == ["", "", "\u0085", "\u2028", "\u2028"]


def test_unfinished_groups_raise(spark):
    chain = [(f"u{k}", f"a{k + j}") for k in range(12) for j in (0, 1)]
    pairs = spark.createDataFrame(chain, "user_id string, ip_address string")
    with pytest.raises(RuntimeError):
        connected_users(pairs, max_iter=1)
    assert {r.group_id for r in connected_users(pairs).collect()} == {"u0"}
