"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm.periodic_runs import periodic_runs, runs_of_codes


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            shorter = any(run[:-d] == run[d:] for d in range(1, period))
            if len(run) >= max(24, 3 * period) and not shorter:
                found.append((start, start + len(run), period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(rng: random.Random) -> list[int]:
    """Made-up words in loops within loops, cut off at odd places."""
    words: list[int] = []
    while len(words) < rng.choice([0, 10, 60, 200]):
        letters = rng.choice([2, 2, 3, 8])
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 25))]
        if rng.random() < 0.4:
            unit = unit * rng.randint(1, 4) + [rng.randrange(letters)]
        words += unit * rng.randint(1, 6)
        words = words[: len(words) - rng.randint(0, min(5, len(words)))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 5))]
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        codes = np.array([w for t in texts for w in t], np.int64)
        got = [tuple(map(int, run)) for run in zip(*runs_of_codes(codes, first))]
        assert got == [(a + int(f), b + int(f), p) for t, f in zip(texts, first) for a, b, p in every_run(t)]


def test_documents_with_runs(spark):
    rng = random.Random(8)
    texts = [" ".join(f"é{w}" for w in looping_text(rng)) for _ in range(40)]
    texts += [None, "", " \n ", "stop  " * 30, texts[0], "a b\tc " * 8 + "end"]
    rows = [(k if k else None, text, "x", 5) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    got = {r.doc_id or 0: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for key, text in enumerate(texts):
        words, runs = (text or "").split(), every_run((text or "").split())
        cut = {i for a, b, p in runs for i in range(a + p, b)}
        assert got[key].n_words == len(words)
        assert [tuple(r) for r in got[key].runs] == [(a, b - a, p) for a, b, p in runs]
        assert got[key].text == " ".join(w for i, w in enumerate(words) if i not in cut)
    assert periodic_runs(docs.limit(0)).count() == 0
