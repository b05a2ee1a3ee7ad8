"""Byte-level BPE pre-tokens of whole batches, each distinct one encoded once per worker.

Byte-level BPE never merges across the pieces that its split pattern cuts a
text into, so a text's ids are its pieces' ids end to end. The cuts are found
on code-point arrays instead of with a regular expression; most pieces recur,
so encoding costs little more than finding them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

from parcelflow.llm import textarrays as ta

# The pattern whose matches ``piece_starts`` reproduces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where a match of ``SPLIT_PATTERN`` begins; every character is in one match.

    A run of letters, numbers or other marks is a piece, together with one
    space before it. Of white space before a piece, all but the last character
    is a piece, and so is the last one unless it is that space.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = ta.kinds()[points]
    first = np.zeros(n, bool)
    first[bounds[:-1][bounds[:-1] < n]] = True
    last = np.zeros(n, bool)
    last[:-1] = first[1:]
    last[-1] = True
    white = kind == ta.SPACE
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    _cut_contractions(points, kind, first, begins)
    # The last white-space character before other text is a piece or joins the next one.
    tail = white & ~last
    tail[:-1] &= ~white[1:]
    tail[-1] = False
    joins = tail & (points == 0x20)
    starts = begins | tail
    starts[1:] &= ~(joins[:-1] & ~first[1:])
    return np.flatnonzero(starts)


def _cut_contractions(points: np.ndarray, kind: np.ndarray, first: np.ndarray, begins: np.ndarray) -> None:
    """Let an apostrophe that begins a piece take a contraction's letters with it."""
    quotes = np.flatnonzero((points == 0x27) & begins)
    n = len(points)
    for at in quotes.tolist():
        # A space before the apostrophe takes it into a run of marks.
        if at and not first[at] and points[at - 1] == 0x20:
            continue
        for letters in CONTRACTIONS:
            end = at + 1 + len(letters)
            if end <= n and not first[at + 1 : end].any() and all(
                points[at + 1 + k] == ord(c) for k, c in enumerate(letters)
            ):
                begins[at + 1 : end] = False
                if end < n:
                    begins[end] = True
                break


def piece_hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece; ``starts`` are the pieces' starts, and every character is in one.

    Each character's part is mixed with its place in the piece before the parts
    are added, so that no words are built alike enough to cancel out.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(points)))
    places = np.arange(len(points)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(ta.mixed(places << 21 | points), starts)
    return ta.mixed(sums + lengths.astype(np.uint64))


class PieceEncoder:
    """Encodes batches of texts with ``encode_pieces``, remembering the pieces met.

    ``encode_pieces`` maps a list of pieces to their ids, one array each. The
    memory is dropped whenever it holds ``remembered`` pieces, so a worker's
    size stays bounded. Pieces are told apart by a 64-bit hash.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Sequence[np.ndarray]], remembered: int = 1_000_000):
        self._encode_pieces, self._remembered = encode_pieces, remembered
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[int, int] = {}
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the texts: all ids end to end, and the texts' offsets in them."""
        for first, end in ta.slices(texts, ta.SHORT_SLICE_CHARS):
            yield self._encode_slice(texts[first:end])

    def _encode_slice(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        points, bounds = ta.code_points(texts)
        starts = piece_starts(points, bounds)
        ends = np.append(starts[1:], len(points)).astype(np.int64)
        codes, distinct = pd.factorize(piece_hashes(points, starts))
        where = np.zeros(len(distinct), np.int64)
        where[codes] = np.arange(len(codes))
        if len(self._rows) > self._remembered:
            self._forget()
        rows = np.fromiter((self._rows.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        if len(new := np.flatnonzero(rows < 0)):
            rows[new] = self._learn(distinct[new], "".join(texts), starts[where[new]], ends[where[new]])
        ids, at = ta.ragged_take(self._ids, self._bounds, rows[codes])
        return ids, at[np.searchsorted(starts, bounds)]

    def _learn(self, hashes: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = self._encode_pieces([text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        rows = np.arange(len(hashes)) + len(self._bounds) - 1
        self._rows.update(zip(hashes.tolist(), rows.tolist(), strict=True))
        self._ids = np.concatenate([self._ids, *found]).astype(np.int32, copy=False)
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum([len(x) for x in found])])
        return rows
