"""A compressed set of positions that answers which position comes k-th.

Positions are kept by their upper bits in containers of 65,536 each.  A container is a
sorted array, a bitmap or a list of runs, whichever is smallest, and the set knows how
many positions lie before each container.  To select the k-th position, the container
is found in those totals and then asked for the rest of the way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPAN = 1 << 16


@dataclass
class ArrayContainer:
    """Few positions: the sorted lower 16 bits of each."""

    low: np.ndarray

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.low[k].astype(np.int64)


@dataclass
class BitmapContainer:
    """Many positions: one bit for each that is possible, and the ones before every byte."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, k: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, k, "right") - 1
        ones = np.cumsum(np.unpackbits(self.bits[byte, None], axis=1, bitorder="little"), axis=1)
        return byte * 8 + np.argmax(ones == (k - self.before[byte] + 1)[:, None], axis=1)


@dataclass
class RunContainer:
    """Neighbouring positions: where each run begins, and the positions before it."""

    first: np.ndarray
    before: np.ndarray

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.first[run].astype(np.int64) + k - self.before[run]


def _container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    starts = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
    size, as_runs = min(2 * len(low), _SPAN // 8), 4 * len(starts)
    if as_runs < size:
        return RunContainer(low[starts], starts)
    if 2 * len(low) <= _SPAN // 8:
        return ArrayContainer(low)
    present = np.zeros(_SPAN, np.uint8)
    present[low] = 1
    counts = present.reshape(-1, 8).sum(axis=1, dtype=np.int64)
    return BitmapContainer(np.packbits(present, bitorder="little"), np.cumsum(counts) - counts)


class BoundarySet:
    """Sorted distinct positions, from 0 on, in containers."""

    def __init__(self, positions: np.ndarray):
        keys, starts = np.unique(positions >> 16, return_index=True)
        ends = np.append(starts[1:], len(positions))
        self.keys, self.before, self.size = keys, starts, len(positions)
        self.containers = [_container((positions[a:b] & (_SPAN - 1)).astype(np.uint16)) for a, b in zip(starts, ends)]

    def __len__(self) -> int:
        return self.size

    def select(self, k: np.ndarray) -> np.ndarray:
        """The positions with ``k`` smaller ones before them."""
        out = np.zeros(len(k), np.int64)
        which = np.searchsorted(self.before, k, "right") - 1
        for c in np.unique(which):
            asked = which == c
            out[asked] = (self.keys[c] << 16) + self.containers[c].select(k[asked] - self.before[c])
        return out
