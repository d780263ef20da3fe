"""Token ids of whole texts from a byte-level BPE file of the tokenizers library.

Running the library over raw text repeats its work for every occurrence of a
word. Here a batch is cut where any token must end, equal pieces are found by
Arrow's dictionary encoding, and the library encodes each distinct piece once.
The ids are those of encoding the texts whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidemark.llm.words import slices, text_bytes

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes that may end a white-space character; no cut is made after them unless a two-byte letter is certain.
_MAYBE_SPACE_END = np.zeros(256, dtype=bool)
_MAYBE_SPACE_END[[*range(0x00, 0x21), 0x7F, *range(0x80, 0x90), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Marks that never share a piece with a letter before them (an apostrophe may).
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?")] = True

#: Pieces a worker remembers besides those of its last batch; more only cost time, never change ids.
REMEMBERED_PIECES = 300_000
#: Values that ``gather`` copies in one step, which bounds its index arrays.
COPIED_AT_ONCE = 1 << 18


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def _letters(data: np.ndarray) -> np.ndarray:
    """For each byte, whether it surely belongs to a letter (ASCII, or U+00C0 to U+017F but for two signs)."""
    letter = _ASCII_LETTER[data]
    second = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC5) & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    letter[1:] |= second
    letter[:-1] |= second
    return letter


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of pieces that can be encoded one by one.

    Cuts are made before ASCII white space that follows another character, and between a letter and a mark.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        before = data[:-1]
        closed = ~_MAYBE_SPACE_END[before]
        closed[1:] |= (before[1:] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        cut[1:-1] = (_SPACE[data[1:]] & closed) | (_MARK[data[1:]] & _letters(data)[:-1])
    cut[offsets] = True
    return np.flatnonzero(cut)


def only_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each string consists of letters, after one space at most; such a string is never cut further."""
    others = np.concatenate(([0], np.cumsum(~_letters(data))))
    spaced = data[offsets[:-1]] == 0x20
    return others[offsets[1:]] - others[offsets[:-1]] == spaced


def binary_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary array without nulls, and the offset of each string in them."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    buffer = strings.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[starts[p] : starts[p] + lengths[p]]`` for each p of ``picks``."""
    size = lengths[picks]
    ends = np.cumsum(size)
    out = np.empty(int(ends[-1]) if len(ends) else 0, values.dtype)
    at = done = 0
    while at < len(size):
        stop = max(at + 1, int(np.searchsorted(ends, done + COPIED_AT_ONCE, side="right")))
        end, source = int(ends[stop - 1]), starts[picks[at:stop]]
        if stop == at + 1:
            out[done:end] = values[source[0] : source[0] + end - done]
        else:
            within = size[at:stop]
            place = np.repeat(source - (ends[at:stop] - within - done), within)
            place += np.arange(end - done)
            out[done:end] = values[place]
        at, done = stop, end
    return out


class PieceEncoder:
    """Encodes pieces of text with the tokenizers library, remembering those that keep coming back.

    Words of Latin letters go straight to the library's merge model; all else takes its whole path.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.characters = {b: c for b, c in enumerate(byte_characters())}
        self.common: dict[bytes, bytes] = {}  # piece -> its ids as 32-bit integers
        self.last: dict[bytes, bytes] = {}

    def encode_all(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has.

        Remembers the pieces of the last batch, and those that two batches running had.
        """
        if len(self.common) > REMEMBERED_PIECES:
            self.common.clear()
        common, last, new, out = self.common, self.last, {}, []
        data, offsets = binary_parts(pieces)
        words = only_letters(data, offsets).tolist()
        mapped, offsets = data.tobytes().decode("latin-1").translate(self.characters), offsets.tolist()
        for k, piece in enumerate(pieces.to_pylist()):
            ids = common.get(piece)
            if ids is None:
                ids = last.pop(piece, None)
                if ids is not None:
                    common[piece] = ids
                elif words[k]:
                    found = [t.id for t in self.model.tokenize(mapped[offsets[k] : offsets[k + 1]])]
                    ids = new[piece] = array("i", found).tobytes()
                else:
                    ids = new[piece] = array("i", self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids).tobytes()
            out.append(ids)
        self.last = new
        return np.frombuffer(b"".join(out), np.int32), np.fromiter(map(len, out), np.int64, len(out)) // 4


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


def token_ids(texts: pa.Array, encode_all) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and where each text's ids start in it (with the end at last).

    ``encode_all`` turns an Arrow array of distinct pieces into their ids, in one array, and the number of each.
    """
    data, offsets = text_bytes(texts)
    bounds = cut_pieces(data, offsets)
    pieces = slices(data, bounds).dictionary_encode()
    values, lengths = encode_all(pieces.dictionary)
    picks = pieces.indices.to_numpy()
    ids = gather(values, np.cumsum(lengths) - lengths, lengths, picks)
    ends = np.concatenate(([0], np.cumsum(lengths[picks])))
    return ids, ends[np.searchsorted(bounds[:-1], offsets)]
