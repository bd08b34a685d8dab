"""A wavelet matrix over token ids, kept in one compressed file.

The ids are stored as bit planes, highest bit first.  After each plane the ids are
parted: those with a 0 bit come first, those with a 1 bit after them, each in their
old order.  Counting the ones before a position in a plane (rank) then leads from
plane to plane, which gives a token at any position, the number of times a token
occurs before a position, and the place of its k-th occurrence, all without
unpacking the rest.  Planes are compressed in blocks, with the ones before each
block written beside them.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import numpy as np
import zstandard

MAGIC = b"TOKWM1\n\0"
BLOCK_BITS = 1 << 19


def build(tokens: np.ndarray, rows: dict[str, np.ndarray], bits: int = 16) -> bytes:
    """A file's bytes: ``tokens`` (below 2 ** ``bits``) and the integer columns ``rows`` that describe them."""
    pack = zstandard.ZstdCompressor(level=1).compress
    body: list[bytes] = []
    at = 0

    def put(data: bytes) -> list[int]:
        nonlocal at
        body.append(pack(data))
        at += len(body[-1])
        return [at - len(body[-1]), len(body[-1])]

    header = {"n": len(tokens), "bits": bits, "planes": [], "rows": {}}
    for name, values in rows.items():
        header["rows"][name] = put(np.diff(values, prepend=0).astype("<i8").tobytes())
    left = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    for level in reversed(range(bits)):
        ones = (left >> left.dtype.type(level)) & left.dtype.type(1) != 0
        packed = np.packbits(ones, bitorder="little")
        step = BLOCK_BITS // 8
        blocks = [put(packed[i : i + step].tobytes()) for i in range(0, len(packed), step)]
        counts = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BITS), dtype=np.int64) if len(ones) else []
        header["planes"].append({"blocks": blocks, "ones": np.cumsum([0, *counts]).tolist()})
        left = np.concatenate([left[~ones], left[ones]])
    top = pack(json.dumps(header).encode())
    return b"".join([MAGIC, struct.pack("<Q", len(top)), top, *body])


class WaveletMatrix:
    """Reads what ``build`` made."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        (size,) = struct.unpack_from("<Q", data, 8)
        unpack = zstandard.ZstdDecompressor().decompress
        header = json.loads(unpack(data[16 : 16 + size]))
        body = memoryview(data)[16 + size :]

        def get(place: list[int]) -> bytes:
            return unpack(body[place[0] : place[0] + place[1]])

        self.n, self.bits = header["n"], header["bits"]
        self.rows = {k: np.cumsum(np.frombuffer(get(p), "<i8")) for k, p in header["rows"].items()}
        self._planes, self._get = header["planes"], get
        self._block = lru_cache(64)(self._unpacked)

    def _unpacked(self, level: int, block: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self._get(self._planes[level]["blocks"][block]), np.uint8), bitorder="little")

    def _zeros(self, level: int) -> int:
        return self.n - self._planes[level]["ones"][-1]

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK_BITS)
        before = self._planes[level]["ones"][block]
        return before + (int(self._block(level, block)[:rest].sum()) if rest else 0)

    def __getitem__(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        token = 0
        for level in range(self.bits):
            bit = int(self._block(level, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._rank(level, at)
            token, at = token * 2 + bit, self._zeros(level) + ones if bit else at - ones
        return token

    def _follow(self, token: int, at: int) -> int:
        for level in range(self.bits):
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if token >> (self.bits - 1 - level) & 1 else at - ones
        return at

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (default: anywhere)."""
        if token >> self.bits:
            return 0
        return self._follow(token, self.n if end is None else end) - self._follow(token, 0)

    def find(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of a token, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        at = self._follow(token, 0) + k
        for level in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) if bit else at)
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        ones = np.array(self._planes[level]["ones"])
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK_BITS, self.n) - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        inside = np.flatnonzero(self._block(level, block) == bit)
        return block * BLOCK_BITS + int(inside[k - before[block]])

    def tokens(self) -> np.ndarray:
        """All tokens in order, rebuilt from the lowest plane up."""
        out = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            packed = b"".join(map(self._get, self._planes[level]["blocks"]))
            ones = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.n, bitorder="little").view(bool)
            above, zeros = np.empty_like(out), self._zeros(level)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << (self.bits - 1 - level))
            out = above
        return out
