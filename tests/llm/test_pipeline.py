"""Each pipeline stage on made-up documents with odd rows and columns named like the stages' own."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long, n_words string, failed string, text_key string, kept string, `first` string, others string"
OWN = ("w", "f", "t", "k", "1", "o")


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghi", k=rng.randint(2, 8))) for _ in range(words)) + "."


def table(spark, rows):
    return spark.createDataFrame([(key, text, len(text or ""), *OWN) for key, text in rows], SCHEMA).repartition(3)


def run(stage, spark, rows):
    docs = table(spark, rows)
    done = stage(spark, docs, "")
    assert done.columns == docs.columns
    found = done.collect()
    assert all(tuple(r)[3:] == OWN and r.n_chars == len(r.text or "") for r in found)
    return Counter((r.doc_id, r.text) for r in found)


def test_quality(spark):
    good = [(1, sentence(1)), (None, sentence(2)), (1, sentence(1))]
    assert run(pipeline.keep_good_documents, spark, [*good, (3, None), (4, ""), (5, "stop it now please " * 40)]) == Counter(good)


def test_near_duplicates(spark):
    rows = [(1, sentence(1)), (1, sentence(1)), (2, sentence(1)), (3, sentence(1) + " more"), (4, sentence(4)), (None, sentence(4)), (None, sentence(4))]
    assert run(pipeline.keep_one_of_each, spark, rows) == Counter([(1, sentence(1)), (4, sentence(4)), (None, sentence(4))])


def test_passages(spark):
    shared = sentence(9, 50)
    rows = [(1, f"{sentence(1)}\n\n{shared}"), (2, f"{sentence(2)}\n{shared} {sentence(3)}\n"), (3, shared), (4, "short"), (None, shared)]
    kept = [rows[0], (2, f"{sentence(2)}\n{sentence(3)}\n"), (4, "short"), (None, shared)]
    assert run(pipeline.remove_repeated_passages, spark, rows) == Counter(kept)


def test_secrets(spark):
    rows = [(1, "password = x9y8z7w6 end"), (2, sentence(2)), (None, "api_key: abc123def"), (4, None)]
    assert run(pipeline.redact_secrets, spark, rows) == Counter([(1, "[secret] end"), rows[1], (None, "[secret]"), rows[3]])


def test_packing(spark):
    rows = [(k, sentence(k, 5 * k)) for k in range(1, 20)] + [(None, sentence(3)), (30, "")]
    found = pipeline.pack_documents(spark, table(spark, rows), "").collect()
    assert Counter(r.doc_id for r in found) == Counter(k for k, _ in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_table(spark, stage):
    assert stage(spark, table(spark, [(1, "x")]).limit(0), "").count() == 0
