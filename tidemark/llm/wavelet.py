"""A wavelet matrix: a sequence of token ids as bit-planes that answer queries.

Plane k holds bit k (highest first) of every id, in an order in which the ids
with a 0 in the plane before precede those with a 1. With counts of ones per
block of 512 bits, any position can be followed through the planes, so one
structure of about 17 bits a token gives access by position, counts of a
token in a prefix, and the positions of a token.
"""

from __future__ import annotations

import json
import struct

import numpy as np

_MAGIC = b"WVMX0001"
_BLOCK = 512  # bits per entry of the rank directory


class BitPlane:
    def __init__(self, packed: np.ndarray, ranks: np.ndarray, size: int):
        self.packed, self.ranks, self.size = packed, ranks, size
        self.ones = int(ranks[-1])
        self.zeros = size - self.ones

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        blocks = -(-len(bits) // _BLOCK)
        packed = np.zeros(blocks * _BLOCK // 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits)
        counts = np.bitwise_count(packed.view(np.uint64)).reshape(blocks, -1).sum(axis=1)
        return cls(packed, np.concatenate(([0], np.cumsum(counts))).astype(np.uint32), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size).view(bool)

    def _inside(self, block: np.ndarray) -> np.ndarray:
        rows = self.packed.reshape(-1, _BLOCK // 8)[block]
        return np.unpackbits(rows, axis=1)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1

    def rank1(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        block = np.minimum(at // _BLOCK, len(self.ranks) - 2)
        before = np.arange(_BLOCK) < (at - block * _BLOCK)[:, None]
        return self.ranks[block].astype(np.int64) + (self._inside(block) & before).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, nth: np.ndarray) -> np.ndarray:
        """The position of the nth (from 0) one or zero."""
        ranks = self.ranks.astype(np.int64)
        if not bit:
            ranks = np.arange(len(ranks)) * _BLOCK - ranks
        block = np.searchsorted(ranks, nth, side="right") - 1
        found = np.cumsum(self._inside(block) == bit, axis=1)
        return block * _BLOCK + (found <= (nth - ranks[block])[:, None]).sum(axis=1)


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 0
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for shift in range(levels - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << shift)).astype(bool)
            planes.append(BitPlane.of(bits))
            ids = np.concatenate((ids[~bits], ids[bits]))
        return cls(planes, len(ids))

    def to_array(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            earlier = np.empty_like(ids)
            earlier[~bits] = ids[: plane.zeros]
            earlier[bits] = ids[plane.zeros :] | ids.dtype.type(1 << shift)
            ids = earlier
        return ids.astype(np.uint32)

    def access(self, at) -> np.ndarray:
        """The ids at the given positions."""
        at = np.atleast_1d(np.asarray(at, dtype=np.int64))
        ids = np.zeros(len(at), np.uint32)
        for plane in self.planes:
            bit = plane.get(at)
            ones = plane.rank1(at)
            at = np.where(bit, plane.zeros + ones, at - ones)
            ids = (ids << np.uint32(1)) | bit
        return ids

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences before ``stop`` lie below the last plane."""
        if not self.planes or token < 0 or token >> len(self.planes):
            return 0, 0
        ends = np.array([0, stop])
        for level, plane in enumerate(self.planes):
            ones = plane.rank1(ends)
            ends = plane.zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of a token before position ``stop`` (the end, if not given)."""
        low, high = self._range(token, self.size if stop is None else stop)
        return high - low

    def locate(self, token: int) -> np.ndarray:
        """The positions of a token, ascending."""
        at = np.arange(*self._range(token, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            at = plane.select(bit, at - plane.zeros if bit else at)
        return at

    def to_bytes(self, extra: bytes = b"") -> list[bytes]:
        """The file's parts: a header, ``extra`` data of the caller, then each plane with its directory."""
        header = json.dumps({"size": self.size, "planes": len(self.planes), "extra": len(extra)}).encode()
        parts = [_MAGIC, struct.pack("<I", len(header)), header, extra]
        for plane in self.planes:
            parts += [plane.packed.tobytes(), plane.ranks.tobytes()]
        return parts

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, bytes]:
        if data[:8] != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        (length,) = struct.unpack_from("<I", data, 8)
        header = json.loads(data[12 : 12 + length])
        at = 12 + length
        extra = data[at : at + header["extra"]]
        at += header["extra"]
        blocks = -(-header["size"] // _BLOCK)
        planes = []
        for _ in range(header["planes"]):
            packed = np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at)
            at += len(packed)
            ranks = np.frombuffer(data, np.uint32, blocks + 1, at)
            at += ranks.nbytes
            planes.append(BitPlane(packed, ranks, header["size"]))
        return cls(planes, header["size"]), extra
