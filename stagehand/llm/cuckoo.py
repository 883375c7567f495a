"""A cuckoo filter over 64-bit keys that takes insertions and deletions in numpy batches."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200


class CuckooFilter:
    """Answers "may hold" for keys: never wrong about a key it holds, rarely wrong about others.

    Each key leaves a 16-bit fingerprint in one of two buckets.  Either bucket
    follows from the other and the fingerprint, so entries can be moved, and
    deleted again, without the key.
    """

    def __init__(self, keys: np.ndarray | None = None, capacity: int = 0):
        keys = np.zeros(0, np.uint64) if keys is None else keys
        self._size(max(capacity, len(keys)))
        if len(keys):
            self.insert(keys)

    def _size(self, capacity: int) -> None:
        need = max(1, int(capacity / (SLOTS * 0.8)))
        self.bits = max(3, (need - 1).bit_length())
        self.table = np.zeros((1 << self.bits, SLOTS), np.uint16)

    @staticmethod
    def _mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return x ^ (x >> np.uint64(33))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = self._mix(keys.astype(np.uint64))
        prints = ((mixed >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (mixed & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        jump = self._mix(prints.astype(np.uint64)) & np.uint64((1 << self.bits) - 1)
        return bucket ^ jump.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        want = prints[:, None]
        return (self.table[first] == want).any(axis=1) | (self.table[second] == want).any(axis=1)

    def has_room(self, more: int) -> bool:
        return np.count_nonzero(self.table) + more <= 0.8 * self.table.size

    def insert(self, keys: np.ndarray) -> None:
        """Add one entry per key.  Raises OverflowError when the filter is full."""
        prints, bucket, second = self._places(keys)
        for kick in range(KICKS):
            left = self._settle(prints, bucket)
            prints, bucket, second = prints[left], bucket[left], second[left]
            if not len(prints):
                return
            if kick == 0:
                bucket = second
                continue
            # Swap with an entry of the bucket; one swap per bucket and turn keeps entries whole.
            _, one = np.unique(bucket, return_index=True)
            slot = (kick + bucket[one]) % SLOTS
            out = self.table[bucket[one], slot].copy()
            self.table[bucket[one], slot] = prints[one]
            prints[one] = out
            bucket[one] = self._other(bucket[one], out)
            second = bucket
        raise OverflowError("the cuckoo filter is full; build it anew with more capacity")

    def _settle(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put entries into free slots of their buckets; a mask of those left over."""
        left = np.ones(len(prints), bool)
        for slot in range(SLOTS):
            todo = np.flatnonzero(left)
            todo = todo[self.table[bucket[todo], slot] == 0]
            _, one = np.unique(bucket[todo], return_index=True)
            todo = todo[one]
            self.table[bucket[todo], slot] = prints[todo]
            left[todo] = False
        return left

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before, one entry each."""
        for p, a, b in zip(*self._places(keys)):
            for bucket in (a, b):
                hit = np.flatnonzero(self.table[bucket] == p)
                if len(hit):
                    self.table[bucket, hit[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls.__new__(cls)
        made.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        made.bits = len(made.table).bit_length() - 1
        return made
