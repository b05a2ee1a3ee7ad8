"""Byte-level BPE encoding and decoding by merge ranks, in padded numpy matrices.

Distinct pieces of similar length share a matrix of ids, one piece a row. In
each round every row merges its leftmost pair of least rank, found in a hash
table of all pairs that form a token; rows that have no such pair leave the
matrix. The ids equal those of the merge loop applied to each piece alone.
"""

import base64
import functools
import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.pieces import PieceEncoder

NO_RANK = np.iinfo(np.int32).max
# A row of a matrix costs its width in every round; longer pieces merge through a heap.
MATRIX_WIDTH = 128


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of the token they form."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._keys(left, right)
        self._mask = (1 << max(4, int(2 * len(keys)).bit_length())) - 1
        self._key = np.full(self._mask + 1, -1, np.int64)
        self._value = np.full(self._mask + 1, NO_RANK, np.int32)
        self.probes, todo = 0, np.arange(len(keys))
        while len(todo):
            slots = self._slots(keys[todo], self.probes)
            free = self._key[slots] < 0
            self._key[slots[free]] = keys[todo[free]]
            placed = self._key[slots] == keys[todo]
            self._value[slots[placed]] = merged[todo[placed]]
            todo, self.probes = todo[~placed], self.probes + 1

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 31 | right.astype(np.int64)

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (ta.mixed(keys) + np.uint64(probe)).astype(np.int64) & self._mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token each pair forms, else NO_RANK. Negative ids form none."""
        out = np.full(len(left), NO_RANK, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self._keys(left[todo], right[todo])
        for probe in range(self.probes):
            slots = self._slots(keys, probe)
            hit = self._key[slots] == keys
            out[todo[hit]] = self._value[slots[hit]]
            more = ~hit & (self._key[slots] >= 0)
            todo, keys = todo[more], keys[more]
            if not len(todo):
                break
        return out


class RankCodec:
    """Encoder and decoder for one vocabulary of (token bytes, rank); the rank is the id."""

    def __init__(self, vocabulary: bytes):
        rows = (line.split() for line in vocabulary.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        size = max(self._ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self._ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._bounds = ta.offsets([len(t) for t in tokens])
        self._of_byte = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self._ranks[token[:k]], self._ranks[token[k:]], rank)
            for token, rank in self._ranks.items()
            for k in range(1, len(token))
            if token[:k] in self._ranks and token[k:] in self._ranks
        ]
        self._pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self._encoder = PieceEncoder(self.encode_pieces)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the texts' offsets in them."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part, bounds in self._encoder.encode(texts):
            ids.append(part)
            counts.append(np.diff(bounds))
        return np.concatenate(ids), ta.offsets(np.concatenate(counts))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end, and the texts' offsets in them."""
        found, at = ta.ragged_take(self._bytes, self._bounds, ids)
        return found, at[bounds]

    def encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece; one that is itself a token is not merged up from its bytes."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if (whole := self._ranks.get(piece)) is not None:
                out[i] = np.array([whole], np.int32)
            elif len(piece) > MATRIX_WIDTH:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, rows in buckets.items():
            for first in range(0, len(rows), 16_384):
                part = rows[first : first + 16_384]
                for i, ids in zip(part, self._merge_matrix([raw[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of pieces of at most ``width`` bytes."""
        lengths = np.array([len(p) for p in pieces])
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[filled] = self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), NO_RANK, np.int32)
        ranks[:, :-1] = self._pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1)
        rows, columns = np.arange(len(pieces)), np.arange(width)
        done: list[np.ndarray] = [ids[0]] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            ended = least == NO_RANK
            for k in np.flatnonzero(ended).tolist():
                done[rows[k]] = ids[k][ids[k] >= 0]
            more = ~ended
            rows, ids, ranks, at, least = rows[more], ids[more], ranks[more], at[more], least[more]
            if not len(rows):
                break
            # Close the gap that the right half of each merged pair leaves.
            take = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, take, 1), np.take_along_axis(ranks, take, 1)
            ids[:, -1], ranks[:, -1] = -1, NO_RANK
            each = np.arange(len(rows))
            ids[each, at] = least
            after = np.where(at + 1 < width, ids[each, np.minimum(at + 1, width - 1)], -1)
            ranks[each, at] = self._pairs.find(least, after)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self._pairs.find(ids[inner, at[inner] - 1], least[inner])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, in time that is nearly linear in its length."""
        ids = self._of_byte[np.frombuffer(piece, np.uint8)]
        n = len(ids)
        first = self._pairs.find(ids[:-1], ids[1:])
        heap = [(rank, i) for i, rank in enumerate(first.tolist()) if rank != NO_RANK]
        heapq.heapify(heap)
        token, rank_at = ids.tolist(), [*first.tolist(), NO_RANK]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pair = functools.lru_cache(maxsize=1 << 16)(
            lambda a, b: int(self._pairs.find(np.array([a]), np.array([b]))[0])
        )
        while heap:
            rank, i = heapq.heappop(heap)
            if token[i] < 0 or rank_at[i] != rank:
                continue
            gone = after[i]
            token[i], token[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    rank_at[left] = pair(token[left], token[after[left]]) if after[left] < n else NO_RANK
                    if rank_at[left] != NO_RANK:
                        heapq.heappush(heap, (rank_at[left], left))
        return np.array([t for t in token if t >= 0], np.int32)


@functools.lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> RankCodec:
    """The worker's codec for a vocabulary; built once."""
    return RankCodec(vocabulary)


class RankTokenizer:
    """Column functions for one rank file (lines of base64 token and rank).

    The driver reads the file and broadcasts it; it has one line per token of
    the vocabulary, whatever the documents' size. Special tokens' strings are
    ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as file:
            self._vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """array<int> with the text's ids; NULL counts as an empty text."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            ids, bounds = codec(vocabulary.value).encode(texts.fill_null("").to_pylist())
            return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """binary with the bytes that the ids stand for; NULL counts as no ids."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            out, done, bounds = [], 0, ta.offsets(counts)
            while done < len(counts):
                end = max(done + 1, int(np.searchsorted(bounds, bounds[done] + ta.SLICE_CHARS, "right")) - 1)
                part, at = codec(vocabulary.value).decode(
                    flat[bounds[done] : bounds[end]], bounds[done : end + 1] - bounds[done]
                )
                data = part.tobytes()
                out += [data[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                done = end
            return pa.array(out, pa.binary())

        return decoded(ids)
