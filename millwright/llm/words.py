"""Vectorised access to the words of Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Everything here works on the UTF-8 buffer
of a whole column with numpy, so a Python task spends its time per column, not
per word.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words longer than this many bytes are hashed one by one.
_LONG = 256
_KEEP = np.array([(1 << (8 * k)) - 1 if k < 8 else (1 << 64) - 1 for k in range(9)], np.uint64)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``n + 1`` offsets of its rows in them."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a text column: byte span of each, and where each row's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        return span_hashes(self.data, self.start, self.end)

    def row_of(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def pick(self, which: np.ndarray) -> pa.LargeBinaryArray:
        """The bytes of the chosen words."""
        return spans(self.data, self.start[which], self.end[which])


def split_words(texts: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """All words of a text column; ``lower`` lower-cases A to Z first, ``apart`` marks the bytes between words."""
    data, at = bytes_of(texts)
    return _runs(_LOWER[data] if lower else data, at, apart)


def _runs(data: np.ndarray, at: np.ndarray, space: np.ndarray) -> Words:
    solid = ~space[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = at[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    size = end - start
    out = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    if not len(out):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    which = np.flatnonzero(size <= _LONG)
    done = 0
    while len(which):
        left = size[which] - done
        out[which] = mix(out[which] ^ (eight[start[which] + done] & _KEEP[np.minimum(left, 8)]))
        which, done = which[left > 8], done + 8
    for i in np.flatnonzero(size > _LONG):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    return out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value first stands, and for every value the number of its distinct one."""
    which = pa.array(values).dictionary_encode().indices.to_numpy()
    first = np.zeros(int(which.max(initial=-1)) + 1, np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    return first, which


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.LargeBinaryArray:
    """Byte spans as an Arrow array."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    index = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])]
    )


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay in one row, and the word each begins at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(size):
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
        total += hashes[k : k + n] * np.uint64(factor | 1)
    inside = np.ones(n, bool)
    for k in range(1, size):
        edge = rows[1:-1] - k
        inside[edge[(edge >= 0) & (edge < n)]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together.

    A single longer text makes a slice of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    _, at = bytes_of(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


class UnitStore:
    """Encodings of text units, each made once per Python worker while it fits.

    ``encode`` turns a list of distinct units into as many byte strings.  Units are
    known by their hash.  When more than ``most`` are held, the store starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], pa.LargeBinaryArray], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.units = pa.array([], pa.large_binary())

    def look_up(self, words: Words) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The store's encodings and, for every word, which of them is its own."""
        hashes = words.hashes()
        first, which = distinct(hashes)
        wanted = hashes[first]
        if len(self.known) > self.most:
            self._clear()
        at = np.searchsorted(self.known, wanted)
        new = np.ones(len(wanted), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != wanted[inside]
        if new.any():
            made = self.encode(words.pick(first[new]).to_pylist())
            place = np.concatenate([self.place, len(self.units) + np.arange(len(made))])
            self.units = pa.concat_arrays([self.units, made])
            known = np.concatenate([self.known, wanted[new]])
            order = np.argsort(known, kind="stable")
            self.known, self.place = known[order], place[order]
            at = np.searchsorted(self.known, wanted)
        return self.units, self.place[at][which] if len(which) else np.zeros(0, np.int64)


def gathered(units: pa.LargeBinaryArray, which: np.ndarray, rows: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Units laid end to end in the order ``which``, and the byte offset of each row in them."""
    taken = units.take(pa.array(which))
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return memoryview(data if data is not None else b""), at[rows]
