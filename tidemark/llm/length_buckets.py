"""Training batches of similar lengths with the least padding.

A batch is padded to the upper bound of its length bucket. From the histogram
of all lengths, dynamic programming chooses the bucket bounds with the least
padding over the whole corpus. Inside a bucket, documents fill batches up to a
budget of padded tokens.

The histogram keeps lengths up to ``EXACT_LENGTHS`` apart and joins longer ones
in steps of under 1%, so its size does not depend on the corpus. Documents are
never cut: the last bound is the longest length. Null and empty texts have
length 0. Null keys and repeated rows are packed like any other. Further
columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import piece_encoder, token_ids
from tidemark.llm.words import text_chunks
from tidemark.llm.workers import provide_package

BUCKETS = 16
TOKENS_PER_BATCH = 65_536
EXACT_LENGTHS = 1024
#: Documents numbered in one task; each bucket is cut into slices of about this many.
SLICE_DOCUMENTS = 100_000


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text."""
    provide_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for batch in text_chunks(batches, "text", 16 << 20):
            _, first = token_ids(batch.column("text"), encoder.encode_all)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": np.diff(first)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_tokens long")


def length_cell(length: Column) -> Column:
    """The histogram cell of a length: itself, or a step of under 1% beyond ``EXACT_LENGTHS``."""
    return F.when(length <= EXACT_LENGTHS, length).otherwise(
        EXACT_LENGTHS + F.ceil(F.log2(length / EXACT_LENGTHS) * 128)
    ).cast("long")


def choose_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the padded total.

    ``lengths`` are distinct and ascending. best[j] is the least padded total
    of the first j lengths; each round allows one more bucket.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    best = np.concatenate(([0.0], lengths * before[1:]))
    cuts = [np.zeros(n + 1, dtype=np.int64)]
    for _ in range(1, min(buckets, n)):
        new, cut = best.copy(), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            totals = best[:j] + lengths[j - 1] * (before[j] - before[:j])
            cut[j] = int(totals.argmin())
            new[j] = totals[cut[j]]
        best = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack_batches(
    lengths: DataFrame, buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH
) -> DataFrame:
    """Add ``bucket``, its ``padded_length``, and ``batch`` (numbered within the bucket) to ``lengths(doc_id, n_tokens)``.

    Reads ``lengths`` several times, so pass a stored table. A document longer
    than the budget is a batch by itself. Only the last batch of a bucket may
    be short: slices of a bucket are numbered alone and then moved up by the
    documents in the slices before.
    """
    cells = lengths.groupBy(length_cell(F.col("n_tokens")).alias("cell")).agg(F.max("n_tokens").alias("top"), F.count("*").alias("n"))
    histogram = sorted((r["top"], r["n"]) for r in cells.collect())
    tops, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    bounds = choose_bounds(tops, counts, buckets)
    slices = max(1, -(-int(counts.sum()) // SLICE_DOCUMENTS))
    limits = F.array(*map(F.lit, bounds)).cast("array<long>")
    placed = lengths.select(
        "doc_id",
        "n_tokens",
        F.size(F.filter(limits, lambda b: b < F.col("n_tokens"))).alias("bucket"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slices)).alias("slice"),
    )
    earlier = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket", "slice").count().select(
        "bucket", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = placed.withColumn("nth", F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("doc_id", "n_tokens")))
    padded = F.get(limits, F.col("bucket"))
    fits = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch) / F.greatest(padded, F.lit(1))))
    return numbered.join(offsets, ["bucket", "slice"]).select(
        "doc_id",
        "n_tokens",
        "bucket",
        padded.alias("padded_length"),
        F.floor((F.col("offset") + F.col("nth") - 1) / fits).alias("batch"),
    )
