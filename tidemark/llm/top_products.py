"""Exact top-k search by inner product, with vectors grouped by length.

Vectors are sorted by length and cut into buckets of similar length. A query
takes the longest bucket first, which gives it a score to reach. For every
further bucket that score becomes a cosine: what the angle between the query
and a vector of that length must reach. Beyond 1 the whole bucket is skipped;
if it is high, the vectors' largest query coordinates alone rule most out;
otherwise only those too short are dropped. What remains is multiplied out,
so the results are exact, ties going to the smaller id.

Vectors that are null, empty, of another than the most common dimension, or hold null
or non-finite components take no part. Null ids take no part. Rows with equal
ids are separate candidates, and as queries each has its own k results. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import create_folder, new_file, open_input, open_output, qualified
from tidemark.llm.workers import provide_package

#: Vectors in a bucket, and in a file of buckets.
BUCKET_VECTORS = 2048
STRIPE_VECTORS = 200_000
QUERY_BLOCK = 256
#: From this cosine on, a few coordinates prune better than the lengths alone.
HIGH_COSINE = 0.5
#: Coordinates looked at first, the query's largest.
FOCUS = 8


def all_finite(vector_column: str) -> Column:
    """Whether a vector is there and has only finite components."""
    v = F.col(vector_column)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & ~F.coalesce(bad, F.lit(True))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``v`` (array of double) and ``norm`` of the vectors that take part."""
    kept = vectors.where(F.col(id_column).isNotNull() & all_finite(vector_column))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    typed = kept.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return typed.withColumn("norm", F.sqrt(square))


def _deal_out(vectors: DataFrame, folder: str, stripes: int) -> list[str]:
    """Write the vectors as files that each hold a share of all lengths, in buckets, longest first."""
    spark = vectors.sparkSession
    folder = qualified(spark, folder)
    create_folder(f"{folder}/stripes")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, writer, out, stripe = [], None, None, None
        for frame in frames:
            for key, part in frame.groupby("stripe", sort=False):
                if key != stripe:
                    if writer is not None:
                        writer.close()
                        out.close()
                    stripe, file = key, new_file(f"{folder}/stripes", ".arrow")
                    out, writer = open_output(file), None
                    files.append(file)
                for start in range(0, len(part), BUCKET_VECTORS):
                    bucket = part.iloc[start : start + BUCKET_VECTORS]
                    matrix = np.stack(bucket["v"].to_numpy()).astype("<f8")
                    flat = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
                    batch = pa.record_batch({"id": pa.array(bucket["id"].to_numpy()), "v": flat})
                    if writer is None:
                        writer = pa.ipc.new_stream(out, batch.schema)
                    writer.write_batch(batch)
        if writer is not None:
            writer.close()
            out.close()
        if files:
            yield pd.DataFrame({"file": pd.Series(files, dtype=object)})

    striped = vectors.withColumn("stripe", F.pmod(F.xxhash64("id"), F.lit(stripes)))
    ordered = striped.repartition(stripes, "stripe").sortWithinPartitions("stripe", F.desc("norm"))
    ordered.mapInPandas(write, "file string").write.parquet(f"{folder}/manifest")
    return [row["file"] for row in spark.read.parquet(f"{folder}/manifest").collect()]


def best_of_bucket(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """Each query's k best vectors of one bucket among those that reach its floor (the score to reach), as (query's place, id, score)."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    longest = norms.max()
    query_norms = np.sqrt((queries * queries).sum(axis=1))
    slack = 1e-9 * query_norms * longest
    hits = []
    for q in np.flatnonzero(floors <= query_norms * longest + slack):
        query, floor = queries[q], floors[q] - slack[q]
        cosine = floor / max(query_norms[q] * longest, 1e-300)
        if not np.isfinite(floor):
            left = np.arange(len(ids))
        elif cosine >= HIGH_COSINE:
            focus = np.argsort(-np.abs(query))[:FOCUS]
            near = vectors[:, focus]
            rest = np.sqrt(np.maximum(norms**2 - (near * near).sum(axis=1), 0))
            query_rest = np.sqrt(max(query_norms[q] ** 2 - (query[focus] ** 2).sum(), 0))
            left = np.flatnonzero(near @ query[focus] + rest * query_rest + slack[q] >= floor)
        else:
            left = np.flatnonzero(norms * query_norms[q] + slack[q] >= floor)
        left = left[ids[left] != query_ids[q]]
        scores = vectors[left] @ query
        good = scores >= floor
        left, scores = left[good], scores[good]
        if len(left) > k:
            bar = np.partition(scores, -k)[-k]
            left, scores = left[scores >= bar], scores[scores >= bar]
        order = np.lexsort((ids[left], -scores))[:k]
        hits += [(int(q), int(ids[left[o]]), float(scores[o])) for o in order]
    return hits


def top_products(queries: DataFrame, vectors: DataFrame, k: int, folder: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k largest inner products with other ids' vectors.

    Both sides are tables of (id, v, norm) as ``usable_vectors`` gives them.
    The vectors go to files below ``folder``; a task takes a block of queries
    through one file, holding one bucket at a time, and passes on k rows per
    query. So every query meets every vector, and no vector is shuffled twice.
    """
    spark = vectors.sparkSession
    provide_package(spark)
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = "query_id long, nth long, vec_id long, score double"
    sizes = vectors.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.desc("n"), "d").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    alike = F.size("v") == common["d"]
    files = _deal_out(vectors.where(alike), folder, -(-common["n"] // STRIPE_VECTORS))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, asked in frame.groupby("file"):
                for start in range(0, len(asked), QUERY_BLOCK):
                    block = asked.iloc[start : start + QUERY_BLOCK]
                    ids, nth, matrix = block["id"].to_numpy(), block["nth"].to_numpy(), np.stack(block["v"].to_numpy())
                    found = [(ids[q], nth[q], vec_id, score) for q, vec_id, score in _search_file(ids, matrix, file, k)]
                    yield pd.DataFrame(found, columns=["query_id", "nth", "vec_id", "score"])

    # Numbered by their vectors, rows with one id keep their numbers when a lost task runs again.
    nth = F.row_number().over(Window.partitionBy("id").orderBy("v")).cast("long")
    asked = queries.where(alike).select("id", "v", nth.alias("nth")).select("*", F.explode(F.array(*map(F.lit, files))).alias("file"))
    tasks = len(files) * -(-queries.count() // QUERY_BLOCK)
    hits = asked.repartition(max(1, tasks), "file", F.pmod(F.xxhash64("id"), F.lit(max(1, tasks // len(files))))).mapInPandas(search, schema)
    best = Window.partitionBy("query_id", "nth").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_file(query_ids: np.ndarray, queries: np.ndarray, file: str, k: int) -> list[tuple[int, int, float]]:
    """The queries' k best vectors of one file, as (query's place, id, score); reading ends where the lengths left can't reach any floor."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floors = np.full(len(query_ids), -np.inf)
    lengths = np.sqrt((queries * queries).sum(axis=1))
    with open_input(file) as source:
        for bucket in pa.ipc.open_stream(source):
            ids = bucket.column("id").to_numpy()
            vectors = bucket.column("v").flatten().to_numpy().reshape(len(ids), -1)
            longest = np.sqrt((vectors * vectors).sum(axis=1)).max()
            if (floors > lengths * longest * (1 + 1e-9)).all():
                break
            for q, vec_id, score in best_of_bucket(query_ids, queries, floors, ids, vectors, k):
                best[q].append((-score, vec_id))
            for q, found in enumerate(best):
                found.sort()
                del found[k:]
                if len(found) == k:
                    floors[q] = -found[-1][0]
    return [(q, vec_id, -negative) for q, found in enumerate(best) for negative, vec_id in found]
