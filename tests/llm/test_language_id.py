"""Language prediction: held-out accuracy, falling back on parts of words, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.llm.jobs import language_job
from tidemark.llm.language_id import learn_languages, predict_languages

# Made-up training texts.
LEARNED = [
    ("the cat and the other thing", "en"),
    ("nothing there is with them", "en"),
    ("der hund und die schöne straße", "de"),
    ("ich bin nicht müde und schlafe", "de"),
    ("это слово", "ru"),
    ("no language is known", None),
    (None, "en"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    docs = spark.createDataFrame(LEARNED, "text string, lang string")
    return learn_languages(docs, str(tmp_path_factory.mktemp("languages")))


def test_words_then_parts_of_words(spark, model):
    assert model.languages == ["de", "en", "ru"]
    texts = {
        1: ("THE thing", "en"),
        2: ("Der Hund", "de"),
        3: ("thothing", "en"),  # no known word
        4: ("schön", "de"),
        5: ("словоэ", "ru"),
        6: (None, "und"),
        7: ("", "und"),
        8: ("12 — 34 «»", "und"),
        9: ("the cat " * 50_000, "en"),
        10: ("漢字", "de"),  # nothing known: all equal
    }
    rows = [(k, text, "other") for k, (text, _) in texts.items()] + [(None, "the cat", "other"), (1, "THE thing", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = predict_languages(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id} == {k: lang for k, (_, lang) in texts.items()}
    assert {r.score for r in got if r.lang_pred == "und"} == {0.0}


def test_nothing_learned(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(none, str(tmp_path))
    docs = spark.createDataFrame([(1, "the cat")], "doc_id long, text string")
    assert [tuple(r) for r in predict_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert predict_languages(none, model).count() == 0


def test_held_out_accuracy(spark, sf_mid):
    found = language_job(spark, sf_mid).where("held_out")
    truth = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang").where("lang IS NOT NULL")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
