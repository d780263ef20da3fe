"""Words of whole texts as numpy arrays, for operators that run on Arrow batches.

A word is a longest run of characters other than the space and U+0009 to
U+000D. Texts are cut on their UTF-8 bytes, which is exact because those
separators are single bytes that occur in no longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The word pattern for Java and Python regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_CLASSES = np.ones(256, dtype=np.uint8)
_WORD_CLASSES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``codes[i]`` is word i's index in ``vocabulary``; ``begin[i]`` and
    ``end[i]`` are its byte range in ``data``; text t holds the words
    ``first[t]`` up to, not including, ``first[t + 1]``.
    """

    data: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words in every batch."""
        return hash_strings(self.vocabulary, seed)[self.codes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The consecutive byte ranges between ``bounds`` as an Arrow array, without copying."""
    bounds = np.ascontiguousarray(bounds, dtype=np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )


def split_words(texts: pa.Array) -> Words:
    return split_runs(texts, _WORD_CLASSES)


def split_runs(texts: pa.Array, classes: np.ndarray) -> Words:
    """Cut texts where the class of their bytes changes; runs of class 0 are left out."""
    data, offsets = text_bytes(texts)
    kind = classes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    begin = bounds[:-1]
    wanted = kind[begin] > 0
    pieces = slices(data, bounds).dictionary_encode()
    begin, end = begin[wanted], bounds[1:][wanted]
    codes = pieces.indices.to_numpy()[wanted]
    return Words(data, codes, pieces.dictionary, begin, end, np.searchsorted(begin, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """64-bit hashes of binary strings, alike in every process."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s, seed) for s in strings.to_pylist()), dtype=np.uint64, count=len(strings))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes (over the whole array)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + n]
        if k % 4 == 3:
            out ^= out >> np.uint64(29)
    return mix(out)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text.

    Bounds the memory of numpy work, whose arrays are several times the text.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
