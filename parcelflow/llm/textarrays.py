"""Text batches as numpy arrays: code points, character kinds, spans and hashes of spans.

The functions work on a few million characters at a time (``slices`` cuts a
batch at document ends; a longer document is a slice of its own), so memory
follows the slice and not the Arrow batch. Texts are never cut.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]

SLICE_CHARS = 1 << 20
# For work that needs many numbers per character and gains nothing from longer slices.
SHORT_SLICE_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


@functools.lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """Kind of each code point: OTHER, LETTER, NUMBER or SPACE."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    groups = "".join(unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    first = np.frombuffer(groups.encode("ascii"), np.uint8)
    table[first == ord("L")] = LETTER
    table[first == ord("N")] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table


@functools.lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """Lower-case form of each code point; unchanged where that form is longer than one."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """(first, end) of consecutive runs of documents with about ``chars`` characters each."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > chars:
            yield first, i
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield first, len(texts)


def offsets(lengths) -> np.ndarray:
    """Start of each item and the end of the last, for items laid end to end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, and the texts' offsets in them."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), offsets([len(t) for t in texts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; a run never crosses a document's end."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self._bases = base, pow(base, -1, 1 << 64)
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self._tables[0]) < n:
            size = max(n, 2 * len(self._tables[0]))
            for k, base in enumerate(self._bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self._tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self._tables


_POWERS = _Powers(_BASE)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``; equal contents have equal hashes."""
    power, inverse = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint32(1)).astype(np.uint64) * power[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, and the texts' offsets in them."""
    points, bounds = code_points(texts)
    starts, ends = runs(kinds()[points] != SPACE, bounds)
    return span_hashes(points, starts, ends), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and the texts' offsets in them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    padded = np.where((counts > 0) & (counts < size), size, counts)
    at = offsets(padded)
    row = np.zeros(at[-1] + size, np.uint64)
    row[np.arange(len(hashes)) + np.repeat(at[:-1] - bounds[:-1], counts)] = hashes
    rolled = np.zeros(at[-1], np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_WORD_BASE) + row[k : k + at[-1]]
    each = np.maximum(padded - size + 1, 0)
    out = offsets(each)
    picks = np.arange(out[-1]) + np.repeat(at[:-1] - out[:-1], each)
    return mixed(rolled[picks]), out


def ragged_take(values: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contents of the chosen items end to end, and their offsets. Item i is values[bounds[i]:bounds[i+1]]."""
    lengths = bounds[items + 1] - bounds[items]
    out = offsets(lengths)
    return values[np.arange(out[-1]) + np.repeat(bounds[items] - out[:-1], lengths)], out
