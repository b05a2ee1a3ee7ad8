"""Minimal perfect hash index: n keys to n slots, about three bits a key, checked by fingerprints."""

import numpy as np

from parcelflow.llm.textarrays import mixed

_LEVEL_STEP = 0x9E3779B97F4A7C15
_PRINT_SEED = 0xD1B54A32D192ED03


def occurrence_keys(ids: np.ndarray) -> np.ndarray:
    """A key for each row of a sorted id column: the id and which of its equal neighbours this is."""
    fresh = np.ones(len(ids), bool)
    fresh[1:] = ids[1:] != ids[:-1]
    first = np.flatnonzero(fresh)
    return key_of(ids, np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids)))))


def key_of(ids, occurrence) -> np.ndarray:
    """Key of the ``occurrence``-th row (from 0) with each id."""
    return mixed(np.asarray(ids, np.int64).astype(np.uint64)) + np.asarray(occurrence).astype(np.uint64)


class HashIndex:
    """Slots 0 to n-1 for n distinct 64-bit keys.

    Keys that fall alone on a bit of the first level get that bit's rank as
    their slot; the others try the next, smaller level, until none is left.
    A key that was never indexed is turned away by the stored fingerprint.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self._bits, self._starts = bits, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._sizes = np.asarray(sizes, np.int64)
        self._ranks = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> "HashIndex":
        levels, left = [], keys
        while len(left):
            size = len(left)
            at = cls._at(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, bool), np.array([len(x) for x in levels]))

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64(_LEVEL_STEP * (level + 1) & 0xFFFFFFFFFFFFFFFF)
        return (mixed(keys ^ step) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for keys that were not indexed."""
        out, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self._starts[:-1], self._sizes, strict=True)):
            at = start + self._at(keys[todo], level, int(size))
            hit = self._bits[at]
            out[todo[hit]] = self._ranks[at[hit]]
            todo = todo[~hit]
            if not len(todo):
                break
        return out

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys ^ np.uint64(_PRINT_SEED)) >> np.uint64(32)).astype(np.uint32)

    def dump(self) -> tuple[bytes, bytes]:
        """(bits, level sizes) as bytes."""
        return np.packbits(self._bits).tobytes(), self._sizes.astype("<u4").tobytes()

    @classmethod
    def load(cls, bits: bytes, sizes: bytes) -> "HashIndex":
        counts = np.frombuffer(sizes, "<u4").astype(np.int64)
        return cls(np.unpackbits(np.frombuffer(bits, np.uint8), count=int(counts.sum())).astype(bool), counts)
