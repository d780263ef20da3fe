"""Near-duplicate documents by weighted MinHash of their word shingles.

Documents are bags of five-word shingles. Two are near duplicates if their
similarity, the shingles they share over the mean size of their bags, is at least
0.8; the smaller counts over the larger ones are then at least two thirds.

Signatures follow BagMinHash. Each shingle emits points in time at a rate equal
to its count, each point naming one signature component, and a component keeps
its first point. Counts are cut into ranges that double in length, each with
a process of its own, so a shingle that occurs a thousand times costs ten
processes and two documents share exactly the points below the smaller count.
Points after the time by which all components are filled are never made.

Equal texts are first reduced to one. Documents that agree in a band of
components meet in a bucket, where each is compared with the bucket's leader,
by exact overlap, so a large group of copies costs one comparison per member.
Those that differ from their leader are then compared with the whole bucket,
block by block. Linked documents form a class.

Documents of one to four words have one shingle, all their words. Null and empty
texts have none and are alone in their class, as are rows with a null key (their
class is null). Repeated rows share a class. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import mix, split_words, text_chunks, window_hashes
from tidemark.llm.workers import provide_package

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 26, 5
#: Smaller over larger counts at which documents are near duplicates, as a fraction; a similarity of 0.8.
SIMILAR = (2, 3)
#: Documents in a block of a bucket, about, and shingles multiplied at once.
BLOCK, COLUMNS = 200, 16_384


def bags_of_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Shingles of a batch: text number, shingle hash and how often it came before, sorted; and a digest per text.

    Texts with equal words have equal digests.
    """
    import xxhash

    words = split_words(texts)
    hashes, first = words.hashes(), words.first
    sizes = np.diff(first)
    digests = [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in zip(first, first[1:])]
    windows = window_hashes(hashes, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = owner[: len(windows)] == owner[SHINGLE_WORDS - 1 :][: len(windows)]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = np.array([int.from_bytes(digests[t][:8], "little") for t in short], dtype=np.uint64)
    text = np.concatenate((owner[: len(windows)][inside], short))
    shingle = np.concatenate((windows[inside], whole))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    starts = np.flatnonzero(new)
    earlier = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    return text, shingle, earlier, digests


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, components: int) -> np.ndarray:
    """Signature matrix of weighted sets given as (text, shingle, count); rows without shingles hold infinity."""
    out = np.full((texts, components), np.inf)
    total = np.bincount(text, weights=count, minlength=texts)
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    each = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    weight, owner = count[each].astype(np.float64), text[each]
    seed = mix(shingle[each] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    clock = np.zeros(len(each))
    with np.errstate(divide="ignore"):
        until = components * (np.log(components) + 3.0) / total
    alive, step = np.arange(len(each)), np.zeros(len(each), np.uint64)
    while True:
        while len(alive):
            step[alive] += np.uint64(1)
            draw = seed[alive] ^ mix(step[alive])
            clock[alive] -= np.log(_uniform(draw)) / rate[alive]
            keep = clock[alive] <= until[owner[alive]]
            # A point past the limit is made again, alike, if the limit moves.
            late = alive[~keep]
            clock[late] += np.log(_uniform(draw[~keep])) / rate[late]
            step[late] -= np.uint64(1)
            alive, draw = alive[keep], draw[keep]
            height = low[alive] + rate[alive] * _uniform(draw + np.uint64(1))
            hit = height < weight[alive]
            place = (mix(draw[hit] + np.uint64(2)) % np.uint64(components)).astype(np.int64)
            np.minimum.at(out, (owner[alive[hit]], place), clock[alive[hit]])
        short = np.isinf(out).any(axis=1) & (total > 0)
        if not short.any():
            return out
        until[short] *= 2
        alive = np.flatnonzero(short[owner])


def _sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    text, shingle, earlier, digests = bags_of_shingles(batch.column("text"))
    last = np.append((text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]), True)[: len(text)]
    n = batch.num_rows
    matrix = signatures(text[last], shingle[last], earlier[last] + 1, n, BANDS * BAND_ROWS)
    bits = matrix.view(np.uint64).reshape(n, BANDS, BAND_ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for k in range(BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    size = np.bincount(text, minlength=n)
    lists = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.astype(np.int64).ravel())
    return pa.record_batch(
        {"doc_id": batch.column("doc_id"), "copy": pa.array(digests, pa.binary()), "size": size.astype(np.int64), "bands": lists}
    )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the words (``copy``), the number of shingles (``size``) and a hash per band."""
    provide_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: map(_sketch_batch, text_chunks(batches, "text")), f"doc_id {key}, copy binary, size long, bands array<long>"
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its bag as a set: a hash of each shingle with its number among equal ones."""
    provide_package(docs.sparkSession)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            text, shingle, earlier, _ = bags_of_shingles(batch.column("text"))
            members = np.where(earlier > 0, mix(shingle ^ mix(earlier.astype(np.uint64))), shingle).astype(np.int64)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bag": pa.ListArray.from_arrays(ends, members)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(bags, f"doc_id {key}, bag array<long>")


def join_classes(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Merge classes: ``labels(id, label)`` after the links (a, b) between ids; a label is its class's smallest id.

    Works on labels, of which few take part, and halves the way to the
    smallest one each round until nothing changes.
    """
    ends = links.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b").select("la", "lb")
    edges = stored(ends.union(ends.select("lb", "la")).toDF("x", "y").where("x != y").distinct(), folder)
    least = edges.groupBy("x").agg(F.least("x", F.min("y")).alias("low"))
    while True:
        least = stored(least, folder)
        nearest = edges.join(least.toDF("y", "ly"), "y").groupBy("x").agg(F.min("ly").alias("near"))
        stepped = least.join(nearest, "x").select("x", F.least("low", "near").alias("low"), F.col("low").alias("old"))
        jump = stepped.select(F.col("x").alias("low"), F.col("low").alias("next"))
        moved = stored(stepped.join(jump, "low").select("x", F.least("low", "next").alias("low"), "old"), folder)
        least = moved.select("x", "low")
        if moved.where("low != old").isEmpty():
            break
    return stored(labels.join(least.toDF("label", "low"), "label", "left").select("id", F.coalesce("low", "label").alias("label")), folder)


def contract_links(ids: DataFrame, links: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """First labels for ``ids(doc_id)``, and fewer links (a, b) that join the same documents.

    A document in a large group has a link from each of its buckets. It takes the
    smallest document it is linked to as its label, and its other links are moved to
    that one, where those of the whole group fall together.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    down = stored(down.withColumn("low", F.min("b").over(Window.partitionBy("a"))), folder)
    first = down.where("b = low").select("a", "b")
    moved = down.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    labels = ids.select(F.col("doc_id").alias("id")).join(first.toDF("id", "low"), "id", "left")
    return stored(labels.select("id", F.coalesce("low", "id").alias("label")), folder), stored(first.union(moved), folder)


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its near duplicates.

    Tables between the steps are written below ``folder``.
    """
    sketches = stored(sketch_documents(docs), folder)
    worded = sketches.where("size > 0 AND doc_id IS NOT NULL")
    copies = stored(worded.groupBy("copy").agg(F.min("doc_id").alias("id")), folder)
    distinct = worded.join(copies.select("id"), F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    entries = distinct.select("id", "size", F.explode("bands").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), folder)
    entries = stored(entries.join(shared, "bucket").select("bucket", "id", "size"), folder)
    involved = stored(entries.select(F.col("id").alias("doc_id")).distinct(), folder)
    bags = stored(shingle_sets(docs.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])), folder)

    leaders = stored(entries.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("lead")), folder)
    led = entries.join(leaders, "bucket").where("id != lead.id")
    pairs = stored(led.where(_comparable(F.col("size"), F.col("lead.size"))).select("bucket", "id", F.col("lead.id").alias("lead")), folder)
    near = stored(compare_bags(stored(pairs.select("id", "lead").distinct(), folder), bags), folder)
    found = pairs.join(near, ["id", "lead"]).select("bucket", "id", F.lit(True).alias("found"))
    members = led.select("bucket", "id").join(found, ["bucket", "id"], "left")
    members = stored(members.select("bucket", "id", F.coalesce("found", F.lit(False)).alias("placed")), folder)
    labels, links = contract_links(involved, near.toDF("a", "b").union(compare_in_blocks(members, bags, folder)), folder)
    labels = join_classes(labels, links, folder)

    classes = stored(copies.join(labels, "id", "left").select("copy", F.coalesce("label", "id").alias("class_id")), folder)
    own = sketches.select("doc_id", F.when(F.col("size") > 0, F.col("copy")).alias("copy"))
    return own.join(classes, "copy", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")
    )


def _comparable(size_a: Column, size_b: Column) -> Column:
    """Bags can't overlap by more than the smaller one's share of the larger."""
    over, under = SIMILAR
    return under * F.least(size_a, size_b) >= over * F.greatest(size_a, size_b)


def compare_bags(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (id, lead) whose bags overlap enough."""
    joined = pairs.join(bags.toDF("id", "bag_a"), "id").join(bags.toDF("lead", "bag_b"), "lead")
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    counted = joined.select("id", "lead", common.alias("n"), (F.size("bag_a") + F.size("bag_b")).alias("both"))
    over, under = SIMILAR
    return counted.where(under * F.col("n") >= over * (F.col("both") - F.col("n"))).select("id", "lead")


def compare_in_blocks(members: DataFrame, bags: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) within each bucket that involve a document not yet ``placed`` in its leader's class.

    ``members(bucket, id, placed)`` are dealt into blocks, those not placed
    into the first ones. Each of these meets every other block of its bucket in
    one group, which multiplies their shingle tables and passes on one link per
    document at most. Placed documents share a class, so their blocks needn't meet.
    """
    provide_package(members.sparkSession)
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK).alias
    placed = F.col("placed")
    counts = members.groupBy("bucket").agg(blocks(~placed)("open"), blocks(placed)("closed"), F.count("*").alias("n"))
    counts = stored(counts.where("open > 0 AND n > 1"), folder)
    nth = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1)))
    dealt = members.join(counts, "bucket").select(
        "bucket",
        "id",
        F.when(placed, F.col("open") + nth("closed")).otherwise(nth("open")).alias("block"),
        (F.col("open") + F.col("closed") == 1).alias("single"),
        F.explode(F.sequence(F.lit(0), F.when(placed, F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1)).alias("other"),
    )
    groups = dealt.where("other != block OR single").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id"
    )

    def links(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        lists = table["bag"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        shingles, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        common = np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, len(shingles), COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            part = np.zeros((len(ids), min(COLUMNS, len(shingles) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        over, under = SIMILAR
        similar = under * common >= over * (sizes[:, None] + sizes - common)
        first = np.arange(len(ids))
        while True:
            nearest = np.where(similar, first, len(ids)).min(axis=1)
            if (nearest == first).all():
                break
            first = nearest
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return groups.join(bags.toDF("id", "bag"), "id").groupBy("bucket", "low", "high").applyInArrow(links, "a long, b long")
