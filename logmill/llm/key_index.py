"""A minimal perfect hash index: constant-time look-up of keys whose values lie elsewhere.

Keys are hashed to bits of a first table twice their number. A key alone on its bit is placed
there; the rest go on to a smaller table, until none is left. The bits set before a key's own one
number the keys from 0 without a gap, at about three bits a key. A key that was never stored may also
arrive at a number, which a fingerprint tells.
"""

from __future__ import annotations

import io

import numpy as np

TABLE_BITS_PER_KEY = 2


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of whole numbers; another seed gives other hashes."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hashes(keys, -1) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """Numbers 0 to n - 1 of n different long keys, and the first row and number of rows of each."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, first: np.ndarray, rows: np.ndarray):
        self.sizes, self.bits, self.prints, self.first, self.rows = sizes, bits, prints, first, rows
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index of ``keys``, one per row and ascending, so that the rows of a repeated key are neighbours."""
        own, first, rows = np.unique(keys, return_index=True, return_counts=True)
        left, tables = own, []
        while len(left):
            size = -(-TABLE_BITS_PER_KEY * len(left) // 64) * 64
            place = _hashes(left, len(tables)) % np.uint64(size)
            single = np.bincount(place.astype(np.int64), minlength=size) == 1
            tables.append(single)
            left = left[~single[place.astype(np.int64)]]
        bits = np.packbits(np.concatenate([*tables, np.zeros(0, bool)]), bitorder="little").view("<u8")
        index = cls(np.array([len(t) for t in tables], np.int64), bits, *np.zeros((3, len(own)), np.uint32))
        number = index._numbers(own)
        index.prints[number], index.first[number], index.rows[number] = _fingerprints(own), first, rows
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number at which each key arrives, -1 if at none."""
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + (_hashes(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[place >> 6] + below)[here]
            left, start = left[~here], start + size
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; no rows for keys that aren't stored."""
        number = self._numbers(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == _fingerprints(keys[known])
        first, rows = np.zeros((2, len(keys)), np.int64)
        first[known], rows[known] = self.first[number[known]], self.rows[number[known]]
        return first, rows

    def arrays(self) -> dict[str, np.ndarray]:
        """What ``KeyIndex`` is made from, by name."""
        return {"sizes": self.sizes, "bits": self.bits, "prints": self.prints, "first": self.first, "rows": self.rows}


def pack(**arrays: np.ndarray) -> bytes:
    """Named arrays as one file in numpy's own format."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    """The arrays of ``pack``."""
    with np.load(io.BytesIO(data)) as stored:
        return dict(stored)
