"""A text quality score from random-indexing word vectors and a small network.

Every unit of text (a run of letters, digits or marks) has a sparse random index
vector derived from its hash. A unit's word vector is the sum of the index
vectors around it over the whole corpus, in a table of ``SLOTS`` rows that units
share by hash, so its size does not depend on the vocabulary. A document is the
mean of its word vectors and of the products of neighbouring ones, which are
large where words repeat. A two-layer network learns the label from these, and
a temperature fitted on labelled rows it has not seen turns its output into
probabilities.

Null and empty texts have zero features and get the score the network gives
those. Rows with null labels or keys are not learned from. Repeated rows are
scored alike; further columns are ignored. Without labels of both values every
document gets the share of label 1 (one half if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, mix, split_runs, text_chunks
from tidemark.llm.workers import provide_package

SLOTS = 1 << 15
DIMENSIONS = 48
REACH = 2  # units on either side that count as context
#: At most so many labelled rows are learned from, those with the smallest hash of their key.
TRAINING_ROWS = 20_000

_CLASSES = np.full(256, 3, dtype=np.uint8)
_CLASSES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_CLASSES[0x30:0x3A] = 2


def split_units(texts: pa.Array) -> Words:
    """Letters, digits and marks as separate units."""
    return split_runs(texts, _CLASSES)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors (``SLOTS`` x ``DIMENSIONS``) over all texts, each row of length 1 or 0.

    Tasks add up their own tables; Spark adds those by row. Only the finished
    table, a few megabytes whatever the corpus, comes to the driver.
    """
    provide_package(docs.sparkSession)
    names = [f"d{k}" for k in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * DIMENSIONS)
        for batch in text_chunks(batches, "text"):
            units = split_units(batch.column("text"))
            hashes = units.hashes()
            slot = _slots(hashes) * DIMENSIONS
            owner = np.repeat(np.arange(batch.num_rows), np.diff(units.first))
            for k in (1, 2):
                index = mix(hashes + np.uint64(k))
                place = (index % np.uint64(DIMENSIONS)).astype(np.int64)
                sign = np.where(index >> np.uint64(63), 1.0, -1.0)
                for step in range(1, REACH + 1):
                    same = owner[step:] == owner[:-step]
                    table += np.bincount((slot[step:] + place[:-step])[same], sign[:-step][same], len(table))
                    table += np.bincount((slot[:-step] + place[step:])[same], sign[step:][same], len(table))
        rows = table.reshape(SLOTS, DIMENSIONS)
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used)] + [pa.array(rows[used, k].astype(np.int64)) for k in range(DIMENSIONS)]
        yield pa.record_batch(columns, names=["slot", *names])

    parts = docs.select("text").mapInArrow(add_up, "slot long, " + ", ".join(f"{n} long" for n in names))
    summed = parts.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors[summed["slot"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features`` (array of float) of every document."""
    spark = docs.sparkSession
    provide_package(spark)
    shared = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in text_chunks(batches, "text", 1 << 20):
            units = split_units(batch.column("text"))
            sizes = np.diff(units.first)
            out = np.zeros((len(sizes), 2 * DIMENSIONS), np.float32)
            filled = np.flatnonzero(sizes)
            if len(filled):
                found = table[_slots(units.hashes())]
                follows = np.zeros_like(found)
                follows[1:] = found[1:] * found[:-1]
                starts = units.first[:-1][filled]
                follows[starts] = 0
                for part, values in enumerate((found, follows)):
                    totals = np.add.reduceat(values, starts, axis=0)
                    out[filled, part * DIMENSIONS : (part + 1) * DIMENSIONS] = totals / sizes[filled, None]
            ends = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "features": pa.ListArray.from_arrays(ends, out.ravel())})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pool, f"doc_id {key}, features array<float>")


@dataclass
class QualityNetwork:
    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def constant_network(width: int, share: float) -> QualityNetwork:
    zero = np.zeros((width, 1))
    share = min(max(share, 1e-6), 1 - 1e-6)
    return QualityNetwork(np.zeros(width), np.ones(width), zero, np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> QualityNetwork:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    if len(y) < 10 or len(np.unique(y)) < 2:
        return constant_network(x.shape[1], float(y.mean()) if len(y) else 0.5)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    net = QualityNetwork(
        x.mean(axis=0),
        x.std(axis=0) + 1e-4,
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)),
        np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden),
        0.0,
    )
    inputs = (x - net.centre) / net.scale
    moments = {name: [0.0, 0.0] for name in ("w1", "b1", "w2", "b2")}
    step = 0
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs) + 1e-4
        for batch in np.array_split(rng.permutation(used), -(-len(used) // 128)):
            step += 1
            raw = inputs[batch] @ net.w1 + net.b1
            active = np.maximum(raw, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ net.w2 + net.b2, -30, 30))) - y[batch]) / len(batch)
            back = np.outer(error, net.w2) * (raw > 0)
            slopes = {"w1": inputs[batch].T @ back + 1e-4 * net.w1, "b1": back.sum(axis=0), "w2": active.T @ error + 1e-4 * net.w2, "b2": error.sum()}
            for name, slope in slopes.items():
                first, second = moments[name]
                first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
                moments[name] = [first, second]
                change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - change)
    logits = net.logits(x[held])

    def loss(temperature: float) -> float:
        z = logits / temperature
        return float(np.mean(np.logaddexp(0, z) - y[held] * z))

    net.temperature = float(min(np.geomspace(0.25, 20, 80), key=loss))
    return net


def learn_quality(features: DataFrame, labels: DataFrame, usable: Column) -> QualityNetwork:
    """Train on the labelled rows for which ``usable``, a condition on ``doc_id``, holds.

    ``labels`` has ``doc_id`` and ``quality``. The rows taken are a sample by
    hash, ``TRAINING_ROWS`` at most.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & usable).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = features.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("features", "quality").toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * DIMENSIONS).astype(np.float64)
    return train_network(x, rows["quality"].to_numpy().astype(np.float64))


def score_documents(features: DataFrame, network: QualityNetwork) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability of label 1."""
    provide_package(features.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": network.score(x)})

    key = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(score, f"doc_id {key}, score double")
