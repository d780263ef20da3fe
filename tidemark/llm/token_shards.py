"""Tokenised corpora as wavelet-matrix shards.

Documents are laid out in ascending ``doc_id`` order; each shard file holds
consecutive whole documents with an end id after each, and answers access,
count and occurrence queries by itself (see ``wavelet``). A manifest table
names the files; only files it names belong to the corpus, so tasks that are
repeated after a lost executor leave no trace in it.

Null texts count as empty, so such a document is its end id alone. Null keys
sort first; documents with equal keys stay next to each other. Columns other
than the key and the text are ignored. An empty table gives an empty manifest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import create_folder, new_file, open_input, open_output, qualified
from tidemark.llm.tokens import piece_encoder, token_ids
from tidemark.llm.wavelet import WaveletMatrix
from tidemark.llm.words import text_chunks
from tidemark.llm.workers import provide_package

#: Ids a shard gathers before it is written; a longer document gets a shard of its own size.
SHARD_TOKENS = 4_000_000

_MANIFEST = "part int, seq int, file string, n_docs long, n_tokens long"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into shard files below ``folder`` and return their manifest.

    The manifest has one row per file: its place in the order (part, seq),
    the file, and its numbers of documents and ids.
    """
    spark = docs.sparkSession
    provide_package(spark)
    folder = qualified(spark, folder)
    create_folder(f"{folder}/shards")

    def save(keys: list[pa.Array], ids: list[np.ndarray], sizes: list[np.ndarray], seq: int) -> dict:
        table = pa.table({"doc_id": pa.chunked_array(keys), "n_tokens": np.concatenate(sizes)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        matrix = WaveletMatrix.build(np.concatenate(ids))
        file = new_file(f"{folder}/shards", ".wvm")
        with open_output(file) as out:
            for part in matrix.to_bytes(sink.getvalue().to_pybytes()):
                out.write(part)
        part = TaskContext.get().partitionId()
        return {"part": part, "seq": seq, "file": file, "n_docs": table.num_rows, "n_tokens": matrix.size}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        keys, ids, sizes, held, rows = [], [], [], 0, []
        for batch in text_chunks(batches, "text", 16 << 20):
            values, first = token_ids(batch.column("text"), encoder.encode_all)
            values = np.insert(values, first[1:], end_id)
            size = np.diff(first) + 1
            keys.append(batch.column("doc_id"))
            ids.append(values)
            sizes.append(size)
            held += len(values)
            if held >= shard_tokens:
                rows.append(save(keys, ids, sizes, len(rows)))
                keys, ids, sizes, held = [], [], [], 0
        if keys:
            rows.append(save(keys, ids, sizes, len(rows)))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_manifest())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _arrow_manifest() -> pa.Schema:
    return pa.schema(
        [("part", pa.int32()), ("seq", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
    )


def read_shard(file: str) -> tuple[WaveletMatrix, pa.Table]:
    """A shard's matrix and its documents (doc_id, n_tokens), in order."""
    with open_input(file) as source:
        matrix, documents = WaveletMatrix.from_bytes(source.read())
    return matrix, pa.ipc.open_stream(documents).read_all()


def shard_starts(manifest: DataFrame) -> DataFrame:
    """Add ``start``, the ids in all files before each.

    The running sum goes over one row per file, so one task holds a
    millionth of the corpus at most.
    """
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_documents(spark: SparkSession, manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """Read every shard back: doc_id, start, n_tokens and the CRC-32 of each document's ids.

    ``start`` counts the ids of all documents before it; the checksum is
    taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, documents = read_shard(row["file"])
                ids = matrix.to_array().astype("<u4")
                sizes = documents["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                table = pa.table(
                    {
                        "doc_id": documents["doc_id"],
                        "start": starts + row["start"],
                        "n_tokens": sizes,
                        "ids_crc32": np.array(sums, dtype=np.int64),
                    }
                )
                yield from table.to_batches()

    provide_package(spark)
    files = max(1, manifest.count())
    placed = shard_starts(manifest).select("file", "start").repartition(files)
    return placed.mapInArrow(read, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")
