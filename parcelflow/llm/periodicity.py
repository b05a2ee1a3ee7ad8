"""Runs of words that repeat with a period, as left by stuck generators, tables of one row and pasted loops.

A run is a stretch of consecutive words with smallest period q that holds at
least four periods and six words, and that no neighbouring word extends.

For every power of two B, the words are cut into blocks of B. A run with a
period from B to 2B - 1 holds a whole block that occurs again one period later.
A convolution gives the sum of squared differences between a block and each
place of the window after it; it is zero just where the block occurs. From
there the run is extended both ways. The convolutions are number-theoretic
transforms in integers, so no rounding hides an occurrence. Blocks with a word
that doesn't recur soon enough can't be in such a run and are left out.
"""

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta

LEAST_WORDS, LEAST_PERIODS = 6, 4
PRIME, ROOT = 2_013_265_921, 31  # PRIME - 1 is 15 * 2**27, and ROOT generates all its residues
OTHER_PRIME = 2_147_483_647
TRANSFORM_CELLS = 1 << 21
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo the prime."""
    out = np.ones(max(count, 1), np.uint64)
    have, step = 1, base % prime
    while have < count:
        out[have : 2 * have] = out[: min(have, count - have)] * np.uint64(step) % np.uint64(prime)
        have, step = 2 * have, step * step % prime
    return out[:count]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo PRIME; a row's length is a power of two."""
    count, size = rows.shape
    prime = np.uint64(PRIME)
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    turns = _powers(pow(root, -1, PRIME) if inverse else root, size // 2, PRIME)
    # Each step halves the transforms that are left and doubles their length; the result is in natural order.
    values, length = rows.reshape(count, size, 1), 1
    while length < size:
        even, odd = values[:, : values.shape[1] // 2], values[:, values.shape[1] // 2 :]
        odd = odd * turns[:: size // (2 * length)][:length] % prime
        values = np.concatenate([even + odd, even + (prime - odd)], axis=2) % prime
        length *= 2
    values = values.reshape(count, size)
    return values * np.uint64(pow(size, -1, PRIME)) % prime if inverse else values


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and distances from ``size`` to 2 * size - 1 at which the block occurs again.

    ``words`` are non-negative integers and end in at least 3 * size others that occur nowhere else.
    """
    prime = np.uint64(PRIME)
    starts, distances = [], []
    for part in np.array_split(blocks, len(blocks) * 2 * size // TRANSFORM_CELLS + 1):
        if not len(part):
            continue
        block = np.zeros((len(part), 2 * size), np.uint64)
        # Backwards, so that the product of the transforms compares equal places.
        block[:, :size] = words[part[:, None] + np.arange(size - 1, -1, -1)]
        window = words[part[:, None] + np.arange(size, 3 * size)].astype(np.uint64)
        squares = np.zeros((len(part), 2 * size + 1), np.uint64)
        np.cumsum(window * window % prime, axis=1, out=squares[:, 1:])
        own = (block * block % prime).sum(axis=1, dtype=np.uint64)
        both = transform(transform(block) * transform(window) % prime, inverse=True)[:, size - 1 : 2 * size - 1]
        total = own[:, None] + squares[:, size : 2 * size] - squares[:, :size]
        row, offset = np.nonzero(total % prime == both * np.uint64(2) % prime)
        starts.append(part[row])
        distances.append(offset + size)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(distances)


class CommonStretch:
    """How far two places of an array agree, by halving steps over hashes of prefixes."""

    def __init__(self, words: np.ndarray, seed: int = 0):
        bases = np.random.default_rng(seed).integers(1 << 20, PRIME, 2).tolist()
        self._size, self._tables = len(words), []
        for prime, base in zip((PRIME, OTHER_PRIME), bases, strict=True):
            powers, sums = _powers(base, len(words) + 1, prime), np.zeros(len(words) + 1, np.uint64)
            np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:-1] % np.uint64(prime), out=sums[1:])
            self._tables.append((np.uint64(prime), powers, sums % np.uint64(prime)))

    def _equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length from left and from right agree; left <= right."""
        same = np.ones(len(left), bool)
        for prime, powers, sums in self._tables:
            a = (sums[left + length] + prime - sums[left]) * powers[right - left]
            same &= a % prime == (sums[right + length] + prime - sums[right]) % prime
        return same

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of places from left and right on that agree."""
        return self._longest(left, right, self._size - right, forward=True)

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of places before left and right that agree."""
        return self._longest(left, right, left, forward=False)

    def _longest(self, left: np.ndarray, right: np.ndarray, room: np.ndarray, forward: bool) -> np.ndarray:
        found = np.zeros(len(left), np.int64)
        step = 1 << max(int(room.max(initial=0)).bit_length() - 1, 0)
        while step:
            fits = found + step <= room
            length = np.where(fits, step, 0)
            shift = found if forward else -found - length
            found += np.where(fits & self._equal(left + shift, right + shift, length), step, 0)
            step //= 2
        return found


def _next_same(words: np.ndarray) -> np.ndarray:
    """Distance from each place to the next one with the same word; the array's length if there is none."""
    order = np.argsort(words, kind="stable")
    out = np.full(len(words), len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period. ``words`` are non-negative integers below 2**31."""
    n, found = len(words), np.zeros((0, 3), np.int64)
    if n < LEAST_WORDS:
        return found
    farthest, stretch, size = _next_same(words), None, 1
    while LEAST_PERIODS * size <= n and len(farthest) > 1:
        # Of a run with a period below 2 * size, at least two neighbouring blocks recur as wholes.
        recurs = farthest < 2 * size
        near = recurs & (np.append(recurs[1:], False) | np.append(False, recurs[:-1]))
        blocks = np.flatnonzero(near) * size
        if len(found) and len(blocks):
            # Within a run of a shorter period there are only multiples of that period.
            blocks = blocks[_covered_to(found, blocks) < blocks + 3 * size - 1]
        if len(blocks):
            if stretch is None:
                stretch = CommonStretch(words)
            padded = np.concatenate([words, words.max() + 1 + np.arange(3 * size)])
            starts, periods = occurrences(padded, blocks, size)
            found = np.concatenate([found, _extended(words, stretch, found, starts, periods, size)])
        pairs = farthest[: len(farthest) // 2 * 2].reshape(-1, 2)
        farthest, size = pairs.max(axis=1), size * 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _covered_to(found: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Farthest end of the known runs that begin at or before each place."""
    order = np.argsort(found[:, 0], kind="stable")
    ends = np.maximum.accumulate(found[order, 0] + found[order, 1])
    at = np.searchsorted(found[order, 0], places, "right")
    return np.where(at > 0, ends[at - 1], 0)


def _extended(
    words: np.ndarray, stretch: CommonStretch, known: np.ndarray, starts: np.ndarray, periods: np.ndarray, size: int
) -> np.ndarray:
    """The runs that blocks of ``size`` and the distances to their next occurrences belong to."""
    if len(known):
        new = _covered_to(known, starts) < starts + periods + size
        starts, periods = starts[new], periods[new]
    # Of neighbouring blocks that recur at the same distance, the first stands for all.
    keys = periods * len(words) + starts
    first = ~np.isin(keys - size, keys) | (starts < size)
    starts, periods = starts[first], periods[first]
    before = stretch.backward(starts, starts + periods)
    length = before + stretch.forward(starts, starts + periods) + periods
    enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    runs = np.unique(np.stack([starts - before, length, periods], axis=1)[enough], axis=0)
    for start, length, period in runs.tolist():
        if not np.array_equal(words[start : start + length - period], words[start + period : start + length]):
            raise ArithmeticError("two different stretches of words have equal hashes")
    return runs


def runs_of_texts(texts: Sequence[str]) -> tuple[list[np.ndarray], list[str]]:
    """Runs of each text, and the text with only the first period of each run, its words joined by one space.

    Words are parted by ASCII white space and compared byte by byte.
    """
    runs, kept = [], []
    for first, end in ta.slices(texts):
        # bytes.split parts at ASCII white space only.
        lists = [text.encode().split() for text in texts[first:end]]
        bounds = ta.offsets([len(words) for words in lists])
        numbers, used = np.zeros(bounds[-1], np.int64), 0
        for words, at in zip(lists, bounds.tolist(), strict=False):
            # Numbers of their own for each text, so that no run crosses its end.
            own = {word: used + k for k, word in enumerate(set(words))}
            numbers[at : at + len(words)] = np.fromiter(map(own.__getitem__, words), np.int64, len(words))
            used += len(own)
        found = find_runs(numbers)
        cuts = np.searchsorted(found[:, 0], bounds)
        depth = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(depth, found[:, 0] + found[:, 2], 1)
        np.add.at(depth, found[:, 0] + found[:, 1], -1)
        stays = np.cumsum(depth)[:-1] == 0
        for k, words in enumerate(lists):
            runs.append(found[cuts[k] : cuts[k + 1]] - [bounds[k], 0, 0])
            if cuts[k] < cuts[k + 1]:
                words = compress(words, stays[bounds[k] : bounds[k + 1]].tolist())
            kept.append(b" ".join(words).decode())
    return runs, kept


def periodic_runs(text: Column) -> Column:
    """struct<runs, text>: the text's runs by start, then period, and the text with each run cut to its first period.

    A run is (start, length, period) in words from 0. The words that are left
    are joined by one space. NULL counts as an empty text, which has no runs.
    """

    @F.arrow_udf(f"struct<runs: {RUNS_TYPE}, text: string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, kept = runs_of_texts(texts.fill_null("").to_pylist())
        rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        fields = [pa.array(np.ascontiguousarray(column)) for column in rows.T]
        structs = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(ta.offsets([len(r) for r in runs]).astype(np.int32)), structs)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], names=["runs", "text"])

    return found(text)
