"""A compressed set of text positions that finds its k-th member quickly.

Positions are grouped by their upper bits into containers of 65,536. Each keeps
its members in the smallest of three forms: a sorted array, a bitmap, or runs of
consecutive positions. The sizes of all containers, added up, lead to the one
that holds the k-th position; a search inside it gives the position.
"""

from __future__ import annotations

import numpy as np

_SPAN = 1 << 16
_BITS = np.array([i.bit_count() for i in range(256)], np.int64)


class ArrayContainer:
    """Sorted members, two bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """One bit for each possible member, and how many are set before each byte."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(_SPAN, np.uint8)
        bits[members] = 1
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(_BITS[self.bytes]) - _BITS[self.bytes]

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return at * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1], bitorder="little"))[k - self.before[at]])


class RunContainer:
    """First members of runs, and how many members precede each run."""

    def __init__(self, members: np.ndarray, starts: np.ndarray):
        self.first, self.before = members[starts].astype(np.uint16), starts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


def _container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    starts = np.flatnonzero(np.diff(members, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(members), _SPAN // 8):
        return RunContainer(members, starts)
    return ArrayContainer(members) if 2 * len(members) <= _SPAN // 8 else BitmapContainer(members)


class BoundarySet:
    """A set of positions, from distinct ones in ascending order."""

    def __init__(self, positions: np.ndarray):
        upper = positions >> 16
        edges = [0, *(np.flatnonzero(np.diff(upper)) + 1).tolist(), len(positions)]
        parts = [(a, b) for a, b in zip(edges, edges[1:]) if b > a]
        self.starts = [int(upper[a]) << 16 for a, _ in parts]
        self.containers = [_container(positions[a:b] & (_SPAN - 1)) for a, b in parts]
        self.ends = np.array([b for _, b in parts], np.int64)

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.ends, k, side="right"))
        return self.starts[at] + self.containers[at].select(k - (int(self.ends[at - 1]) if at else 0))
