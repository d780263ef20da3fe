"""Passages that occur earlier in the corpus, found by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Each window has a minimiser, the run of
``SEED`` words in it with the smallest hash. Neighbouring windows mostly share
one, so they travel together, as one packed string, to the bucket of that
minimiser. Equal windows have equal minimisers and meet in one bucket, where
sorting finds the first of each. Every later one is a repeat, and the words
it covers are removed. Windows are judged on the texts as given.

A packed string that occurs several times in a batch is sent once; the later
copies are settled on the spot. Minimisers that a sample shows to be very common
would fill their buckets, so their windows travel one by one, spread by their
whole content. The sample decides only where windows meet, not what is found.

Order is by ``doc_id``, then by position. Rows with equal ``doc_id`` and text
repeat nothing of each other. Null and empty texts have no words. Rows with a null
``doc_id`` take no part and keep all words. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import gather
from tidemark.llm.words import Words, mix, slices, split_words, text_bytes, text_chunks, window_hashes
from tidemark.llm.workers import provide_package

WINDOW = 20
SEED = 3
#: Share of documents sampled for common minimisers, and how often one must occur there to count as common.
SAMPLE_SHARE, COMMON_IN_SAMPLE = 0.01, 50
#: Text whose windows share a bucket, on average. A bucket is compared in memory, so their number follows the corpus.
BUCKET_BYTES = 8 << 20
#: At most so many common minimisers are told apart; any others stay with their bucket.
MOST_COMMON = 10_000

_SENT = pa.schema(
    [("seed", pa.uint64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("text", pa.large_binary())]
)
_CUTS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def super_kmers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: its hash, the first word, and the end of the last window's words.

    A run ends where the minimiser's place changes, so no window occurs twice in a run.
    """
    hashes = words.hashes()
    sizes = np.diff(words.first)
    value = window_hashes(hashes, SEED)
    place = np.arange(len(value))
    width, target = 1, WINDOW - SEED + 1
    while width < target:
        step = min(width, target - width)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.where(later, value[step:], value[:-step])
        width += step
    ends = np.repeat(words.first[1:], sizes)
    starts = np.flatnonzero(np.arange(len(value)) + WINDOW <= ends[: len(value)])
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    value, place = value[starts], place[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts)) - 1
    return value[at], starts[at], starts[last] + WINDOW


def pack_words(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The words of each range as one string, separated by single spaces."""
    letters = words.end - words.begin
    size = letters + 1
    data = np.append(words.data, np.uint8(0x20))
    begins = np.cumsum(size) - size
    text = gather(data, words.begin, size, np.arange(len(size)))
    text[begins + letters] = 0x20
    total = np.append(begins, size.sum())
    lengths = total[stops] - 1 - total[starts]
    packed = gather(text, total[starts], lengths, np.arange(len(starts)))
    return slices(packed, np.concatenate(([0], np.cumsum(lengths))))


def _serialised(columns: list, schema: pa.Schema) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(columns, schema=schema)
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _send(batch: pa.RecordBatch, common: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One packed table per bucket, and one of repeats that this batch settles by itself."""
    words = split_words(batch.column("text"))
    seed, start, stop = super_kmers(words)
    single = np.isin(seed, common)
    if single.any():
        counts = np.where(single, stop - start - WINDOW + 1, 1)
        each = np.repeat(np.arange(len(seed)), counts)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        alone = single[each]
        start, stop = start[each] + nth, np.where(alone, start[each] + nth + WINDOW, stop[each])
        seed = seed[each].copy()
        seed[alone] = window_hashes(words.hashes(), WINDOW)[start[alone]]
    text = np.searchsorted(words.first, start, side="right") - 1
    doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
    key = batch.column("text_key").to_numpy(zero_copy_only=False)[text]
    start_in_text, size = start - words.first[text], stop - start
    order = np.lexsort((start_in_text, doc))
    packed = pack_words(words, start[order], stop[order]).dictionary_encode()
    codes = packed.indices.to_numpy()
    firsts = np.unique(codes, return_index=True)[1]
    origin = firsts[codes]
    doc, key, start_in_text, size, seed = (x[order] for x in (doc, key, start_in_text, size, seed))
    later = (doc != doc[origin]) | (start_in_text != start_in_text[origin])
    sent = np.flatnonzero(~later)
    bucket = (mix(seed[sent]) % np.uint64(buckets)).astype(np.int64)
    sent, bucket = sent[np.argsort(bucket, kind="stable")], np.sort(bucket)
    rows: dict[str, list] = {"bucket": [], "settled": [], "packed": []}
    for part in np.split(sent, np.flatnonzero(np.diff(bucket)) + 1) if len(sent) else []:
        columns = [seed[part], doc[part], key[part], start_in_text[part], packed.dictionary.take(pa.array(codes[part]))]
        rows["bucket"].append(int(mix(seed[part[:1]])[0] % np.uint64(buckets)))
        rows["settled"].append(False)
        rows["packed"].append(_serialised([pa.array(c) for c in columns], _SENT))
    if later.any():
        columns = [doc[later], key[later], start_in_text[later], (start_in_text + size)[later]]
        rows["bucket"].append(int(mix(seed[:1])[0] % np.uint64(buckets)))
        rows["settled"].append(True)
        rows["packed"].append(_serialised([pa.array(c) for c in columns], _CUTS))
    return pa.record_batch([pa.array(rows["bucket"], pa.int64()), pa.array(rows["settled"], pa.bool_()), pa.array(rows["packed"], pa.binary())], names=list(rows))


def _repeats_in_bucket(sent: pa.Table) -> pa.Table:
    """The words of every window that occurs earlier among the bucket's packed strings."""
    seeds = sent["seed"].to_numpy()
    _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    sent = sent.filter(pa.array(counts[inverse] > 1))
    if not sent.num_rows:
        return _CUTS.empty_table()
    words = split_words(pa.array(sent["text"].combine_chunks()).cast(pa.large_string()))
    sizes = np.diff(words.first)
    owner = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1), sizes - WINDOW + 1)
    at = words.first[owner] + offset
    doc, start = sent["doc_id"].to_numpy()[owner], sent["start"].to_numpy()[owner] + offset
    content = window_hashes(words.hashes(), WINDOW)[at]
    order = np.lexsort((start, doc, content))
    content, at, doc, start, owner = (x[order] for x in (content, at, doc, start, owner))
    new = np.ones(len(at), dtype=bool)
    new[1:] = content[1:] != content[:-1]
    origin = np.flatnonzero(new)[np.cumsum(new) - 1]
    if not all((words.codes[at + k] == words.codes[at[origin] + k]).all() for k in range(WINDOW)):
        # Two different windows share a hash: group by the words themselves.
        exact = np.unique(words.codes[at[:, None] + np.arange(WINDOW)], axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((start, doc, exact))
        exact, doc, start, owner = (x[order] for x in (exact, doc, start, owner))
        new[1:] = exact[1:] != exact[:-1]
        origin = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[origin]) | (start != start[origin])
    owner, start = owner[later], start[later]
    if not len(owner):
        return _CUTS.empty_table()
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    keys = sent.select(["doc_id", "text_key"]).take(pa.array(owner[first]))
    return pa.table([keys["doc_id"], keys["text_key"], start[first], start[last] + WINDOW], schema=_CUTS)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def common_minimisers(docs: DataFrame) -> np.ndarray:
    """Minimisers that many sampled documents share, at most ``MOST_COMMON``."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            yield pa.record_batch({"seed": super_kmers(split_words(batch.column("text")))[0].view(np.int64)})

    sample = docs.select("text").sample(SAMPLE_SHARE, seed=1)
    counts = sample.mapInArrow(seeds, "seed long").groupBy("seed").count().where(F.col("count") >= COMMON_IN_SAMPLE)
    rows = counts.orderBy(F.desc("count"), "seed").limit(MOST_COMMON).collect()
    return np.array([r["seed"] for r in rows], dtype=np.int64).view(np.uint64)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Word ranges to remove: ``doc_id``, ``text_key`` (a hash of the text), ``start``, ``stop``; ranges may overlap."""
    spark = docs.sparkSession
    provide_package(spark)
    common = common_minimisers(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", 8 << 20):
            yield _send(batch, common, buckets)

    def compare(table: pa.Table) -> pa.Table:
        read = lambda rows: [pa.ipc.open_stream(p).read_all() for p in rows.to_pylist()]
        settled = table["settled"]
        cuts = read(table["packed"].filter(settled))
        sent = read(table["packed"].filter(pc.invert(settled)))
        if sent:
            cuts.append(_repeats_in_bucket(pa.concat_tables(sent)))
        return pa.concat_tables(cuts)

    packed = _keyed(docs).where("doc_id IS NOT NULL").mapInArrow(send, "bucket long, settled boolean, packed binary")
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id long, text_key long, start long, stop long")


def remove_repeats(docs: DataFrame, keep_spacing: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the words each text had and lost (``n_words``, ``n_removed``).

    Kept words are joined by single spaces. With ``keep_spacing`` each keeps the
    white space after it instead, and texts that lose nothing stay as they are.
    """
    ranges = F.collect_list(F.struct("start", "stop"))
    cuts = find_repeats(docs).groupBy("doc_id", "text_key").agg(ranges.alias("_cuts"))
    own = {"doc_id", "text", "text_key", "_cuts", "_starts", "_stops", "n_words", "n_removed"}
    others = [f"`{c}`" for c in docs.columns if c not in own]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"), *others)
    joined = keyed.join(cuts, ["doc_id", "text_key"], "left").select(
        "doc_id", "text", *others, F.col("_cuts.start").alias("_starts"), F.col("_cuts.stop").alias("_stops")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts, n_words, n_removed = _cut_texts(batch, keep_spacing)
            columns = {"doc_id": batch.column("doc_id"), "text": texts}
            columns |= {c: batch.column(c) for c in batch.schema.names if c not in own}
            yield pa.record_batch(columns | {"n_words": n_words, "n_removed": n_removed})

    schema = T.StructType([*joined.drop("_starts", "_stops").schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(cut, schema)


def _cut_texts(batch: pa.RecordBatch, keep_spacing: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = split_words(batch.column("text"))
    depth = np.zeros(len(words.codes) + 1, np.int64)
    for name, change in (("_starts", 1), ("_stops", -1)):
        lists = batch.column(name)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        np.add.at(depth, np.repeat(words.first[:-1], sizes) + places, change)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    first = np.searchsorted(kept, words.first)
    if keep_spacing:
        offsets = text_bytes(batch.column("text"))[1]
        filled = np.diff(words.first) > 0
        begin, end = words.begin.copy(), np.append(words.begin[1:], len(words.data))[: len(words.begin)]
        begin[words.first[:-1][filled]] = offsets[:-1][filled]
        end[words.first[1:][filled] - 1] = offsets[1:][filled]
        size = end - begin
        ends = np.concatenate(([0], np.cumsum(size[kept])))
        texts = slices(gather(words.data, begin, size, kept), ends[first])
    else:
        vocabulary, codes = words.vocabulary.to_pylist(), words.codes[kept]
        texts = pa.array([b" ".join([vocabulary[c] for c in codes[a:b].tolist()]) for a, b in zip(first, first[1:])], pa.large_binary())
    n_words = np.diff(words.first)
    return texts.cast(pa.large_string()).cast(pa.string()), n_words, n_words - np.diff(first)
