"""Prepare a document table for training: filter, deduplicate, redact, pack.

``STAGES`` are applied in order. Each takes the documents that the stage before
it kept and returns those it keeps, changed where its findings ask for it; the
last returns where each document goes in the training batches. Results are
written between stages, so a run can lose executors at any time.

Documents have ``doc_id`` and ``text``; all other columns pass through unchanged, whatever
their names, but for ``n_chars``, which follows the text. Null and empty texts fail the
quality rules. Of rows with equal key and text one stays. Documents with a null key are
compared with none but their exact copies, keep their passages, and are packed like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.length_buckets import pack_batches, token_lengths
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality_ledger import CORPUS_POLICY, apply_policy, measure
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.secret_scan import redact
from tidemark.llm.tokens import default_tokenizer_file
from tidemark.sources.tables import new_warehouse, read_table


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but key and text in one, so that no stage meets their names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("others"))


def _put_back(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again; ``n_chars`` follows the text."""

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length(F.coalesce("text", F.lit(""))).cast("long").alias(name)
        return F.col(name) if name in ("doc_id", "text") else F.col("others")[name].alias(name)

    return done.select(*map(column, docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    rows = _set_apart(docs).select("doc_id", "text", F.struct("text", "others").alias("row"))
    kept = apply_policy(measure(rows), CORPUS_POLICY).where("kept")
    return _put_back(kept.select("doc_id", "row.text", "row.others"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates, and one of rows that are repeated."""
    classes = near_duplicates(docs, new_warehouse(spark, "pipeline-near-duplicates"))
    first = classes.where("doc_id = class_id OR class_id IS NULL").select(F.col("doc_id").alias("first")).distinct()
    rows = _set_apart(docs)
    kept = rows.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    return _put_back(kept.dropDuplicates(["doc_id", "text"]), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without words go."""
    cut = remove_repeats(_set_apart(docs), keep_spacing=True)
    return _put_back(cut.where("n_words > n_removed"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return _put_back(redact(_set_apart(docs)), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a training batch."""
    folder = new_warehouse(spark, "pipeline-lengths")
    token_lengths(docs, default_tokenizer_file()).write.parquet(folder)
    return pack_batches(spark.read.parquet(folder))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the batches."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_warehouse(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
