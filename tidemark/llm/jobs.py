"""Corpus jobs: each applies one operation to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe_automaton import decode_documents, encode_documents
from tidemark.llm.language_id import learn_languages, predict_languages
from tidemark.llm.length_buckets import pack_batches, token_lengths
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.periodic_runs import periodic_runs
from tidemark.llm.quality_ledger import BASE_POLICY, CORPUS_POLICY, apply_policy, measure
from tidemark.llm.quality_model import document_features, learn_quality, score_documents, word_vectors
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.secret_scan import scan_secrets, spans_text
from tidemark.llm.token_shards import read_token_documents, write_token_shards
from tidemark.llm.tokens import default_tokenizer_file
from tidemark.llm.top_products import all_finite, top_products, usable_vectors
from tidemark.llm.warc import read_archives, write_archives
from tidemark.llm.whitening import whiten
from tidemark.sources.tables import new_warehouse, read_table


def token_shards_job(
    spark: SparkSession, tables_dir: str, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``documents`` as token shards and read them back: place, length and checksum of each document."""
    documents = read_table(spark, tables_dir, "documents")
    folder = folder or new_warehouse(spark, "token_shards")
    manifest = write_token_shards(documents, folder, tokenizer_file or default_tokenizer_file())
    return read_token_documents(spark, manifest)


def token_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document with the token automaton; returns digests of ids and decoded text."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return decode_documents(encoded, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rules_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the rule ledger of ``documents`` and apply the base and corpus policies to it."""
    folder = folder or new_warehouse(spark, "quality_ledger")
    measure(read_table(spark, tables_dir, "documents").select("doc_id", "text")).write.parquet(folder)
    judged = apply_policy(apply_policy(spark.read.parquet(folder), BASE_POLICY, "base_kept"), CORPUS_POLICY)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~F.col("base_kept")).alias("base_failed"), "kept", "failed"
    )


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three strong kinds, a digest of those, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(spans_text(F.col("spans"), base_only=True), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def web_archive_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as indexed web archives and read every record back: its payload's length, digest and holder."""
    index = write_archives(read_table(spark, tables_dir, "pages"), folder or new_warehouse(spark, "web_archive"))
    return read_archives(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_products_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector of ``embeddings`` with all others.

    Components are taken in 256ths, rounded down, so that scores are whole numbers.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = read_table(spark, tables_dir, "embeddings").where(all_finite("embedding"))
    vectors = usable_vectors(finite.select("vec_id", whole.alias("v")), "vec_id", "v")
    queries = vectors.where("id % 50 = 0")
    found = top_products(queries, vectors, 5, folder or new_warehouse(spark, "top_products"))
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from ``documents`` every word of a 20-word passage that occurs earlier; returns counts and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest ``doc_id``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), folder or new_warehouse(spark, "near_duplicates"))


def length_buckets_job(
    spark: SparkSession, tables_dir: str, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack every document into batches of similar token lengths."""
    folder = folder or new_warehouse(spark, "length_buckets")
    documents = read_table(spark, tables_dir, "documents")
    token_lengths(documents, tokenizer_file or default_tokenizer_file()).write.parquet(folder)
    return pack_batches(spark.read.parquet(folder))


def quality_score_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Score the quality of every document; every third key by its checksum is held out from learning."""
    folder = folder or new_warehouse(spark, "quality_score")
    documents = read_table(spark, tables_dir, "documents")
    document_features(documents, word_vectors(documents)).write.parquet(folder)
    features = spark.read.parquet(folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = learn_quality(features, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_documents(features, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs(doc_id, text)``: its runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first is reported, and of those the one with the shortest period.
    """
    most = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run")))
    )["run"]
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def whitened_vectors_job(spark: SparkSession, tables_dir: str, folder: str | None = None, components: int = 16) -> DataFrame:
    """Coordinates of every vector of ``embeddings`` along the leading principal components, whitened.

    Entries are taken in 64ths, rounded down and moved up by a million; those beyond 2^34 count as that.
    """
    finite = read_table(spark, tables_dir, "embeddings").where(all_finite("embedding"))
    limit = F.lit(2.0**40)
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(-limit, F.least(limit, c.cast("double") * 64))) + F.lit(1_000_000))
    rows = whiten(finite.select(F.col("vec_id").alias("id"), whole.alias("v")), components, folder or new_warehouse(spark, "whitening"))
    return rows.withColumnRenamed("id", "vec_id")


def language_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The language of every document; every fifth key by its checksum is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(documents.where(~held_out), folder or new_warehouse(spark, "languages"))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
