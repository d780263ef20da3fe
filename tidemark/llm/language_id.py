"""The language of a text, from its words first and from pieces of words where those are unknown.

The model counts, by language, the words of all labelled texts and the character
n-grams of those words (with their ends marked). A word it knows is scored by its
frequency in each language. For any other word the longest n-grams of which it knows
one are used, down to single characters. A text's score for a language is the sum
over its words; the result is the likeliest language and its probability among all.

Counts cover all labelled texts. The model keeps, for words and for each length of
n-gram, the most frequent ones, ``MODEL_VALUES`` numbers for each, which bounds what is
sent to the tasks; words beyond that count as unknown and fall back on n-grams.

Words are runs of letters, in lower case. Null texts and texts without a letter get
``und`` and score 0, as do all texts if nothing was learned. Equal scores go to the
language first in the alphabet. Rows with a null language are not learned from; repeated
rows count as often as they occur. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import hash_strings, mix, split_runs, text_chunks
from tidemark.llm.workers import provide_package

UNKNOWN = "und"
#: Lengths of n-grams, from the longest; 0 stands for whole words in the model.
LENGTHS = (5, 4, 3, 2, 1)
#: Frequencies kept for words, and for each length of n-gram: keys times languages.
MODEL_VALUES = 1 << 20
#: What every count is raised by, so that none is zero.
SMOOTHING = 0.1

_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass
class LetterWords:
    """Distinct words of a batch; ``codes[i]`` is the word at place i (-1: no letter), ``first`` bounds the texts."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


def letter_words(texts: pa.Array) -> LetterWords:
    runs = split_runs(texts, _CLASSES)
    lower = pc.utf8_lower(runs.vocabulary.cast(pa.large_string()))
    # Runs also hold marks outside ASCII, such as dashes and quotes.
    plain = pc.replace_substring_regex(lower, r"[^\pL\pM]+", "")
    plain = pc.if_else(pc.match_substring_regex(plain, r"\pL"), plain, "").dictionary_encode()
    distinct = plain.dictionary.cast(pa.large_binary())
    empty = pc.equal(plain.dictionary, "").to_numpy(zero_copy_only=False)
    codes = plain.indices.to_numpy(zero_copy_only=False)[runs.codes].astype(np.int64)
    return LetterWords(distinct, np.where(empty[codes], -1, codes) if len(codes) else codes, runs.first)


def word_grams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of each word, and the word each belongs to."""
    marked = b"".join(b"\x02" + w + b"\x03" for w in words.to_pylist()).decode()
    points = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.cumsum(points == 2) - 1
    size = len(points) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(size, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + points[k : k + size]
    inside = owner[:size] == owner[length - 1 :]
    if length == 1:
        inside = points > 3
    return mix(hashes[inside]), owner[:size][inside]


def _count(codes: np.ndarray, hashes: np.ndarray, weights: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, place = np.unique(hashes, return_inverse=True)
    return np.full(len(keys), length), keys.view(np.int64), np.bincount(place, weights, len(keys)).astype(np.int64)


def count_pieces(docs: DataFrame) -> DataFrame:
    """``lang``, ``length`` (0: word), ``key`` (a hash) and how often it occurs in the texts of that language."""
    provide_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = letter_words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            of_word = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(words.first))
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                used = words.codes[(of_word == code) & (words.codes >= 0)]
                times = np.bincount(used, minlength=len(words.distinct))
                held = np.flatnonzero(times)
                distinct, times = words.distinct.take(pa.array(held)), times[held]
                parts = [_count(used, hash_strings(distinct), times, 0)]
                for length in LENGTHS:
                    hashes, owner = word_grams(distinct, length)
                    parts.append(_count(used, hashes, times[owner], length))
                lengths, keys, counts = (np.concatenate(x) for x in zip(*parts))
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(keys), pa.string()), "length": lengths.astype(np.int32), "key": keys, "n": counts}
                )

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    found = known.mapInArrow(pieces, "lang string, length int, key long, n long")
    return found.groupBy("length", "key", "lang").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """For each length: sorted hashes, and the logarithm of their frequency in each language."""

    languages: list[str]
    keys: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]

    def look_up(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash in ``scores``; -1 if unknown."""
        keys = self.keys[length]
        if not len(keys):
            return np.full(len(hashes), -1)
        row = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[row] == hashes, row, -1)

    def score_words(self, words: pa.Array) -> np.ndarray:
        """A score for each word and language: of the word itself, or the mean of its longest known n-grams."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        row = self.look_up(0, hash_strings(words))
        out[row >= 0] = self.scores[0][row[row >= 0]]
        left = np.flatnonzero(row < 0)
        for length in LENGTHS:
            if not len(left):
                break
            hashes, owner = word_grams(words.take(pa.array(left)), length)
            row = self.look_up(length, hashes)
            owner, row = owner[row >= 0], row[row >= 0]
            found = np.bincount(owner, minlength=len(left))
            for lang in range(len(self.languages)):
                total = np.bincount(owner, self.scores[length][row, lang], len(left))
                out[left, lang] = total / np.maximum(found, 1)
            left = left[found == 0]
        return out


def learn_languages(docs: DataFrame, folder: str) -> LanguageModel:
    """Count the pieces of all ``docs(text, lang)`` and keep the most frequent ones."""
    counts = stored(count_pieces(docs), folder)
    totals = {(r["lang"], r["length"]): r["n"] for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    model = LanguageModel(languages, {}, {})
    keys = max(1, MODEL_VALUES // max(1, len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    for length in (0, *LENGTHS):
        of_length = counts.where(F.col("length") == length)
        by_lang = F.collect_list(F.struct("lang", "n")).alias("by_lang")
        top = of_length.groupBy("key").agg(F.sum("n").alias("total"), by_lang).orderBy(F.desc("total"), "key").limit(keys).toArrow()
        found = top["key"].combine_chunks().to_numpy().view(np.uint64) if top.num_rows else np.zeros(0, np.uint64)
        table = np.full((len(found), len(languages)), SMOOTHING)
        if len(found):
            lists = top["by_lang"].combine_chunks()
            row = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy())
            entries = lists.flatten()
            column = [place[lang] for lang in entries.field("lang").to_pylist()]
            table[row, column] += entries.field("n").to_numpy()
        all_counts = np.array([totals.get((lang, length), 0) for lang in languages], float)
        order = np.argsort(found)
        model.keys[length] = found[order]
        model.scores[length] = np.log(table[order] / (all_counts + SMOOTHING * (len(found) + 1))).astype(np.float32)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language among the learned ones."""
    spark = docs.sparkSession
    provide_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in text_chunks(batches, "text"):
            words = letter_words(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[words.codes >= 0]
            codes = words.codes[words.codes >= 0]
            best, score = np.full(batch.num_rows, len(known.languages)), np.zeros(batch.num_rows)
            if known.languages:
                each = known.score_words(words.distinct)
                sums = np.stack([np.bincount(text, each[codes, k], batch.num_rows) for k in range(len(known.languages))], axis=1)
                worded = np.bincount(text, minlength=batch.num_rows) > 0
                best = np.where(worded, sums.argmax(axis=1), best)
                score = np.where(worded, 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {key}, lang_pred string, score double")
