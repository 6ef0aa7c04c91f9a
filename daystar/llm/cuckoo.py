"""A cuckoo filter over 64-bit keys: insert, look up and delete."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # fingerprints per bucket
MOVES = 200  # displacements tried before the filter counts as full


class FilterFull(Exception):
    """An insertion found no free slot; the filter must be rebuilt larger."""


class CuckooFilter:
    """Holds a 16-bit fingerprint of each key in one of two buckets.

    A look-up never misses a key that is present; it may report one that is
    absent, so hits need a check against the stored keys.
    """

    def __init__(self, buckets: int = 64, cells: bytes | None = None):
        """``buckets`` is rounded up to a power of two; ``cells`` restores a saved filter."""
        if cells is None:
            self.cells = [0] * ((1 << max(buckets - 1, 1).bit_length()) * SLOTS)
        else:
            self.cells = np.frombuffer(cells, "<u2").tolist()
        self._mask = len(self.cells) // SLOTS - 1

    @classmethod
    def holding(cls, keys: list[int]) -> CuckooFilter:
        """A filter with room to spare, filled with ``keys``; doubles until all fit."""
        buckets = max(16, len(keys) // 2)
        while True:
            made = cls(buckets)
            try:
                for key in keys:
                    made.insert(key)
                return made
            except FilterFull:
                buckets *= 2

    def to_bytes(self) -> bytes:
        return np.array(self.cells, "<u2").tobytes()

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return (mark in self.cells[SLOTS * first:SLOTS * (first + 1)]
                or mark in self.cells[SLOTS * second:SLOTS * (second + 1)])

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
            if not self.cells[slot]:
                self.cells[slot] = mark
                return True
        return False

    def insert(self, key: int) -> None:
        """Add ``key``.  On ``FilterFull`` an older fingerprint has lost its slot:
        the filter is then no longer valid and must be rebuilt from the keys."""
        mark, first, second = self._places(key)
        if self._put(first, mark) or self._put(second, mark):
            return
        bucket = second
        for move in range(MOVES):
            slot = SLOTS * bucket + move % SLOTS
            mark, self.cells[slot] = self.cells[slot], mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return
        raise FilterFull

    def delete(self, key: int) -> None:
        """Remove a key that is present; removing another one would harm the filter."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
                if self.cells[slot] == mark:
                    self.cells[slot] = 0
                    return
