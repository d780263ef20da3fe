"""Stretches of a text that repeat themselves with a fixed period, as in looping output.

A run is a stretch of consecutive words with smallest period q that holds at
least three periods and ``SHORTEST`` words, and that no neighbouring word extends
with the same period.

Every run with a period from m to 2m holds a block of m words, aligned to a
multiple of m, that occurs again one period later. So each aligned block of 8,
16, 32, ... words asks for its occurrences in the window next to it. All suffixes
that start with a block are neighbours in the suffix array, and a wavelet tree
over that array finds the next text position among them. Up to two occurrences
give their distances as candidate periods. Three or more form an arithmetic
progression; the block then repeats with a shorter period itself, and the
distances between the ends of the stretches that do so are the candidates.
Candidates are extended as far as the period holds.

Texts are looked at one by one and whole; memory is some hundred bytes a word of
the longest text. Null and empty texts have no runs. Repeated rows and null keys
pass through, each row with its own result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.words import Words, mix, split_words, text_chunks, window_hashes
from tidemark.llm.workers import provide_package

SHORTEST = 24
#: Periods that a run must hold.
PERIODS = 3
#: Length of the smallest blocks. Two of them and a period no longer than one fit into the shortest run.
SMALLEST_BLOCK = SHORTEST // 3

_PRIME = np.int64(2**31 - 1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class PositionTree:
    """A wavelet tree over text positions that finds the next position within a range of the suffix array."""

    def __init__(self, positions: np.ndarray):
        self.levels = max(1, int(positions.max()).bit_length()) if len(positions) else 1
        self.planes = []
        for shift in range(self.levels - 1, -1, -1):
            ones = (positions >> shift & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.planes.append((packed, before, len(ones) - int(ones.sum())))
            positions = np.concatenate((positions[~ones], positions[ones]))

    @staticmethod
    def _ones_before(plane: tuple, at: np.ndarray) -> np.ndarray:
        packed, before, _ = plane
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & mask)

    def next_at_least(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest position of at least ``least`` in each range [low, high); -1 if there is none."""
        smaller = np.where(least >> self.levels > 0, high - low, 0)
        a, b = low, high
        for level, plane in enumerate(self.planes):
            bit = (least >> (self.levels - 1 - level) & 1).astype(bool)
            ones_a, ones_b = self._ones_before(plane, a), self._ones_before(plane, b)
            zeros_a, zeros_b = a - ones_a, b - ones_b
            smaller = smaller + np.where(bit, zeros_b - zeros_a, 0)
            a, b = np.where(bit, plane[2] + ones_a, zeros_a), np.where(bit, plane[2] + ones_b, zeros_b)
        found = smaller < high - low
        a, b, nth = low, np.where(found, high, low), np.where(found, smaller, 0)
        value = np.zeros(len(low), np.int64)
        for plane in self.planes:
            ones_a, ones_b = self._ones_before(plane, a), self._ones_before(plane, b)
            zeros = (b - ones_b) - (a - ones_a)
            bit = nth >= zeros
            nth = np.where(bit, nth - zeros, nth)
            a, b = np.where(bit, plane[2] + ones_a, a - ones_a), np.where(bit, plane[2] + ones_b, b - ones_b)
            value = value * 2 + bit
        return np.where(found, value, -1)


@dataclass
class Blocks:
    """Aligned blocks that occur more than once: their start, length and range in the suffix array."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """The suffix array of ``codes``, and the repeated blocks of the texts [start, stop) in it.

    Sorts by the first 1, 2, 4, ... words, as long as a block of that length may
    belong to a run; suffixes that agree for longer stay in any order.
    """
    total = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.ones(total, dtype=bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    first = np.flatnonzero(new)
    sizes = np.zeros(total + 1, np.int64)
    sizes[first] = np.diff(np.append(first, total))
    rank = np.full(total + 1, -1, np.int64)  # the end of the codes sorts first
    rank[order] = np.repeat(first, sizes[first])
    longest, length, found = int((stops - starts).max()), 1, [(np.zeros(0, np.int64),) * 4]
    while True:
        if length >= SMALLEST_BLOCK:
            blocks = (stops - starts) // length
            nth = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            at = np.repeat(starts, blocks) + nth * length
            at = at[sizes[rank[at]] > 1]
            found.append((at, np.full(len(at), length), rank[at], rank[at] + sizes[rank[at]]))
        active = order[sizes[rank[order]] > 1]
        if not len(active) or length * 2 > max(longest // PERIODS, SMALLEST_BLOCK):
            break
        old, key = rank[active], rank[np.minimum(active + length, total)]
        by = np.lexsort((key, old))
        active, old, key = active[by], old[by], key[by]
        changes = np.ones(len(active), dtype=bool)
        changes[1:] = old[1:] != old[:-1]
        group = np.flatnonzero(changes)[np.cumsum(changes) - 1]
        changes[1:] |= key[1:] != key[:-1]
        first = np.flatnonzero(changes)
        part = np.diff(np.append(first, len(active)))
        start = (old + first[np.cumsum(changes) - 1] - group)[first]
        sizes[start] = part
        rank[active] = np.repeat(start, part)
        order, length = active, length * 2
    return np.argsort(rank[:-1], kind="stable"), Blocks(*(np.concatenate(x) for x in zip(*found)))


class Periods:
    """Tells how far a period holds around a position, by checksums of all prefixes."""

    def __init__(self, codes: np.ndarray, seed: int):
        draw = np.random.default_rng(seed)
        self.sums = []
        for base in draw.integers(2**20, int(_PRIME) - 1, 2):
            powers = np.ones(len(codes) + 1, np.int64)
            filled = 1
            while filled < len(powers):
                step = powers[filled - 1] * base % _PRIME
                more = min(filled, len(powers) - filled)
                powers[filled : filled + more] = powers[:more] * step % _PRIME
                filled += more
            sums = np.concatenate(([0], np.cumsum((codes + 1) * powers[:-1] % _PRIME) % _PRIME))
            self.sums.append((sums, powers))

    def _alike(self, at: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        alike = np.ones(len(at), dtype=bool)
        for sums, powers in self.sums:
            here = (sums[at + length] - sums[at]) % _PRIME * powers[period] % _PRIME
            alike &= here == (sums[at + period + length] - sums[at + period]) % _PRIME
        return alike

    def extend(self, at: np.ndarray, period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each position, within [start, stop), that has the period."""
        ends = []
        for limit, side in ((stop - at - period, 0), (at - start, 1)):
            low, high = np.zeros(len(at), np.int64), np.maximum(limit, 0)
            while (low < high).any():
                middle = (low + high + 1) // 2
                alike = self._alike(at - side * middle, period, middle)
                low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
            ends.append(low)
        return at - ends[1], at + period + ends[0]


def _candidates(blocks: Blocks, tree: PositionTree, periods: Periods, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of blocks and periods they may repeat with; ``start`` and ``stop`` bound each block's text."""
    small = np.flatnonzero(blocks.size == SMALLEST_BLOCK)
    which = np.concatenate((np.arange(len(blocks.size)), small))
    window = np.concatenate((blocks.start + blocks.size, blocks.start[small] + 1))
    end = np.minimum(window + blocks.size[which], stop[which])
    seen, least = [], window
    for _ in range(3):
        found = tree.next_at_least(blocks.low[which], blocks.high[which], least)
        found = np.where((found >= 0) & (found < end), found, -1)
        seen.append(found)
        least = np.where(found >= 0, found + 1, end)
    at, pairs = blocks.start[which], []
    for found in seen:
        there = found >= 0
        pairs.append((which[there], (found - at)[there]))
    many = np.flatnonzero(seen[2] >= 0)
    if len(many):
        inner, owner = (seen[1] - seen[0])[many], which[many]
        low_a, high_a = periods.extend(at[many], inner, start[owner], stop[owner])
        low_b, high_b = periods.extend(seen[0][many], inner, start[owner], stop[owner])
        for distance in (inner, low_b - low_a, high_b - high_a):
            there = distance > 0
            pairs.append((owner[there], distance[there]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def runs_of_codes(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and period of every run, by start and period; text t has the codes ``first[t]`` to ``first[t + 1]``."""
    none = np.zeros(0, np.int64)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes >= SHORTEST)
    if not len(filled):
        return none, none, none
    # A separator of its own after each text keeps suffixes of different texts apart.
    shift = np.arange(len(filled))
    starts = np.cumsum(sizes[filled]) - sizes[filled] + shift
    stops = starts + sizes[filled]
    text = np.repeat(np.arange(len(filled)), sizes[filled])
    joined = np.empty(int(stops[-1]) + 1, np.int64)
    joined[stops] = int(codes.max()) + 1 + shift
    to_codes = (first[:-1][filled] - starts)[text]
    places = np.arange(len(text)) + text
    joined[places] = codes[places + to_codes]
    order, blocks = sort_suffixes(joined, starts, stops)
    if not len(blocks.start):
        return none, none, none
    tree = PositionTree(order)
    owner = np.searchsorted(starts, blocks.start, side="right") - 1
    for seed in count():
        periods = Periods(joined, seed)
        which, period = _candidates(blocks, tree, periods, starts[owner], stops[owner])
        at, within = blocks.start[which], owner[which]
        fits = period * PERIODS <= sizes[filled][within]
        at, within, period = at[fits], within[fits], period[fits]
        low, high = periods.extend(at, period, starts[within], stops[within])
        long = high - low >= np.maximum(SHORTEST, PERIODS * period)
        low, high, period, within = low[long], high[long], period[long], within[long]
        # A stretch also has the multiples of its smallest period.
        by = np.lexsort((period, high, low))
        low, high, period, within = low[by], high[by], period[by], within[by]
        new = np.ones(len(low), dtype=bool)
        new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        low, high, period, within = low[new], high[new], period[new], within[new]
        # Equal checksums of different words would show here; other checksums are taken then.
        if all(np.array_equal(joined[a : b - p], joined[a + p : b]) for a, b, p in zip(low, high, period)):
            break
    by = np.lexsort((period, low))
    back = (first[:-1][filled] - starts)[within][by]
    return low[by] + back, high[by] + back, period[by]


def _texts_with_repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts in which a block of the smallest size occurs twice; only these can have runs."""
    sizes = np.diff(first)
    windows = window_hashes(hashes, SMALLEST_BLOCK)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(windows)) + SMALLEST_BLOCK <= first[1:][text[: len(windows)]]
    text = text[: len(windows)][inside]
    keys = windows[inside] ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    return np.unique(text[order[1:][twice]])


def _find_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch.column("text"))
    sizes = np.diff(words.first)
    chosen = _texts_with_repeats(words.hashes(), words.first)
    picked = np.repeat(words.first[chosen] - (np.cumsum(sizes[chosen]) - sizes[chosen]), sizes[chosen])
    picked += np.arange(len(picked))
    first = np.concatenate(([0], np.cumsum(sizes[chosen])))
    low, high, period = runs_of_codes(words.codes[picked].astype(np.int64), first)
    within = np.searchsorted(first, low, side="right") - 1
    text, moved = chosen[within], (words.first[chosen] - first[:-1])[within]
    depth = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(depth, low + moved + period, 1)
    np.add.at(depth, high + moved, -1)
    kept = np.cumsum(depth[:-1]) == 0
    ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(sizes))))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (low - first[within], high - low, period)], fields=list(_RUN))
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "n_words": sizes,
            "runs": pa.ListArray.from_arrays(ends, runs),
            "text": _join_words(words, kept),
        }
    )


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    first = np.concatenate(([0], np.cumsum(kept)))[words.first]
    offsets = pa.array(first, pa.int64())
    strings = words.vocabulary.cast(pa.large_string()).take(pa.array(words.codes[kept]))
    lists = pa.LargeListArray.from_arrays(offsets, strings)
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of words, ``runs`` (start, length, period; in words) and the text with one period of each run.

    Runs are ordered by start, then period. The text keeps a word unless some run
    holds it after its first period; kept words are joined by single spaces.
    """
    provide_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: map(_find_in_batch, text_chunks(batches, "text", 8 << 20)),
        f"doc_id {key}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string",
    )
