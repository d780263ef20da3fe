"""The quality network on rows it has not learned from."""

from __future__ import annotations

from tidemark.llm.jobs import quality_score_job


def test_held_out_accuracy(spark, sf_mid, tmp_path):
    scored = quality_score_job(spark, sf_mid, str(tmp_path / "features"))
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert scored.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0
