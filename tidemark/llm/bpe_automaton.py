"""Byte-pair encoding and decoding by a token automaton instead of repeated merging.

The automaton's arcs are labelled with tokens, and its paths are exactly the
token sequences that byte-pair merging can leave. It starts as one state with
an arc for every byte and takes in the merges in order. The merge (u, v) -> x

- adds an arc x beside every arc u that an arc v could follow,
- gives x a state of its own, a copy of the one after v, and
- cuts the arc v out of the state after u.

As each state and arc is a copy of an older one less later cuts, three tables
(what was copied, when, and the cuts) hold all of the billion or so arcs. A
word has one path, found from left to right by looking arcs up; decoding puts
the labels along a path together.

Null texts count as empty and have no ids; null keys and repeated rows pass
through; columns other than the key and the text are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.tokens import byte_characters, gather, token_ids
from tidemark.llm.words import slices, text_chunks
from tidemark.llm.workers import provide_package

#: How byte-level vocabularies split text before merging; white space before a word leaves one space to it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces and arcs a worker remembers between batches; more only cost time, never change ids.
REMEMBERED_PIECES = 200_000


class TokenAutomaton:
    """Compiled from the vocabulary (token text to id) and the ordered merges."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        import regex

        self.split = regex.compile(SPLIT_PATTERN)
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.prefixes = {t[:k]: -1 for t in vocabulary for k in range(1, len(t))} | vocabulary
        self.arcs: dict[int, bool] = {}  # arcs looked up before
        size = max([*vocabulary.values(), *special.values()], default=0) + 1
        self.size = size
        self.made = [-1] * size  # the merge that made a token's arc and state; -1 for single bytes
        self.arc_of = [0] * size  # the token whose arcs this token's arcs copy
        self.state_of = [0] * size  # the token whose state this token's state copies
        self.cuts: dict[int, int] = {}  # state and arc -> the merge that cut it
        for when, (left, right) in enumerate(merges):
            u, v, x = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.made[x], self.arc_of[x], self.state_of[x] = when, u, v
            self.cuts[u * size + v] = when
        labels = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in special.items()}
        parts = [labels.get(i, b"") for i in range(size)]
        self.label_bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = [len(p) for p in parts]
        self.label_sizes = np.array(self.sizes, np.int64)
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes
        self.seen: dict[bytes, list[int]] = {}  # words and pieces encoded before

    @classmethod
    def from_file(cls, tokenizer_file: str) -> TokenAutomaton:
        """Compile a byte-level BPE file of the tokenizers library."""
        with open(tokenizer_file, encoding="utf-8") as source:
            config = json.load(source)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        raw = lambda token: bytes(byte_of[c] for c in token)
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        vocabulary = {raw(t): i for t, i in config["model"]["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]]
        return cls(vocabulary, [(raw(a), raw(b)) for a, b in merges], special)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that leads to ``state``."""
        key = state * self.size + token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > REMEMBERED_PIECES:
                self.arcs.clear()
            known = self.arcs[key] = self._find_arc(state, token)
        return known

    def _find_arc(self, state: int, token: int) -> bool:
        """Trace the copies an arc comes from; it is there if no cut hit it before it was copied."""
        made, cuts, size = self.made, self.cuts, self.size
        now = len(cuts)
        while True:
            cut = cuts.get(state * size + token)
            if cut is not None and cut < now:
                return False
            state_made, arc_made = made[state], made[token]
            if state_made > arc_made:
                state, now = self.state_of[state], state_made
            elif arc_made >= 0:
                token, now = self.arc_of[token], arc_made + 1
            else:
                return True

    def _labels_at(self, word: bytes, start: int) -> list[int]:
        """Tokens whose labels the word holds at ``start``, shortest first."""
        found, get = [], self.prefixes.get
        for stop in range(start + 1, len(word) + 1):
            token = get(word[start:stop])
            if token is None:
                break
            if token >= 0:
                found.append(token)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The word's only path through the automaton.

        Longer labels are tried first. Every prefix has one path too, so a
        position from which the end can't be reached is never tried again.
        """
        n, at, path, size, sizes, arcs = len(word), 0, [], self.size, self.sizes, self.arcs
        dead, options = set(), [self._labels_at(word, 0)]
        while at < n:
            state, choices = path[-1] if path else -1, options[-1]
            while choices:
                token = choices.pop()
                stop = at + sizes[token]
                if stop in dead:
                    continue
                if state < 0 or (arcs.get(state * size + token) or self.has_arc(state, token)):
                    path.append(token)
                    at = stop
                    if at < n:
                        options.append(self._labels_at(word, stop))
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary lacks bytes of {word[:40]!r}")
                dead.add(at)
                options.pop()
                at -= sizes[path.pop()]
        return path

    def encode_text(self, text: str) -> list[int]:
        """Ids of a text or piece; the strings of special tokens become those tokens."""
        ids, seen = [], self.seen
        has_special = self.special_split and self.special_split.search(text)
        for k, part in enumerate(self.special_split.split(text) if has_special else [text]):
            if k % 2:
                ids.append(self.special[part])
                continue
            for word in self.split.findall(part):
                key = word.encode()
                known = seen.get(key)
                if known is None:
                    known = seen[key] = self.encode_word(key)
                ids += known
        return ids

    def encode_all(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has."""
        if len(self.seen) > REMEMBERED_PIECES:
            self.seen.clear()
        seen, out = self.seen, []
        for piece in pieces.to_pylist():
            ids = seen.get(piece)
            if ids is None:
                ids = seen[piece] = self.encode_text(piece.decode())
            out.append(ids)
        sizes = np.fromiter(map(len, out), dtype=np.int64, count=len(out))
        return np.fromiter(chain.from_iterable(out), dtype=np.int32, count=int(sizes.sum())), sizes

    def decode_all(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of the id runs between the offsets ``first``; bytes that are no UTF-8 become U+FFFD."""
        data = gather(self.label_bytes, self.label_starts, self.label_sizes, ids)
        ends = np.concatenate(([0], np.cumsum(self.label_sizes[ids])))
        texts = slices(data, ends[first])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def automaton(tokenizer_file: str) -> TokenAutomaton:
    return TokenAutomaton.from_file(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the ids (array of int) of every document's whole text."""
    provide_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = automaton(tokenizer_file)
        for batch in text_chunks(batches, "text", 8 << 20):
            ids, first = token_ids(batch.column("text"), compiled.encode_all)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": lists})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the ids as given and the text they stand for; null ids give an empty text."""
    provide_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = automaton(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column("ids")
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                first = np.concatenate(([0], np.cumsum(sizes)))
                texts = compiled.decode_all(lists.flatten().to_numpy(zero_copy_only=False), first)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists, "text": texts})

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, ids array<int>, text string")
