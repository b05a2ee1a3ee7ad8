"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

New words of a batch lie end to end in one flat array of symbols. In each
round every segment finds its least pair rank and merges the leftmost pairs of
that rank at once; then the array is compacted, until no pair remains. A
segment ends where no piece of the vocabulary holds both neighbouring symbols
side by side, so nothing can ever merge across its ends, and long words fall
into short segments. Words met before are looked up.

The ids equal those of the sentencepiece library for BPE models that leave the
text as it is but for marked spaces, and fall back to bytes.
"""

import functools
import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.bpe import PairTable

SPACE = "▁"  # stands for a space in pieces
NEVER = np.iinfo(np.int32).max
GONE = -2
# Words remembered by a worker before it starts anew.
REMEMBERED = 500_000


class Vocabulary:
    """Pieces, their merge order, and which symbols can stand side by side within a piece."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that mark spaces and change nothing else are supported")
        self.size, self.end_id = library.vocab_size(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(self.size)]
        self.of_byte = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {*self.of_byte.tolist(), *(i for i in range(self.size) if library.is_control(i) or library.is_unknown(i))}
        pieces = {name: i for i, name in enumerate(names) if i not in special}
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("models with pieces of several words are not supported")
        # A character that only occurs inside longer pieces is a symbol too, but no piece.
        symbols = dict(pieces)
        for letter in sorted(set("".join(pieces)) - pieces.keys()):
            symbols[letter] = self.size + len(symbols) - len(pieces)
        scores = np.full(self.size, -np.inf)
        for i in pieces.values():
            scores[i] = library.get_score(i)
        # Equal scores are equal ranks: of those, the leftmost pair merges first.
        self._rank = np.append(np.unique(-scores, return_inverse=True)[1].astype(np.int32), np.int32(NEVER))
        self._pairs = self._neighbours(pieces, symbols)
        letters = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self._letters, self._letter_ids = (np.array(part, np.int64) for part in zip(*letters, strict=True))
        runs = [i for name, i in pieces.items() if len(name) > 1 and not name.strip(SPACE)]
        last = all(scores[i] == scores[list(pieces.values())].min() for i in runs)
        # Length of the longest piece of spaces, if such pieces merge after all others.
        self.most_spaces = max((len(names[i]) for i in runs), default=0) if last else 0
        self._bytes_of(names, pieces)

    def _neighbours(self, pieces: dict[str, int], symbols: dict[str, int]) -> PairTable:
        """For symbols that are neighbours within a piece: the piece they form, or else ``size``."""
        found = {}
        for piece in pieces:
            for cut in range(1, len(piece)):
                lefts = [(a, symbols[piece[a:cut]]) for a in range(cut) if piece[a:cut] in symbols]
                rights = [(b, symbols[piece[cut:b]]) for b in range(cut + 1, len(piece) + 1) if piece[cut:b] in symbols]
                for a, left in lefts:
                    for b, right in rights:
                        found[left, right] = pieces.get(piece[a:b], self.size)
        left, right = np.array(list(found), np.int64).reshape(-1, 2).T
        return PairTable(left, right, np.fromiter(found.values(), np.int64, len(found)))

    def _bytes_of(self, names: list[str], pieces: dict[str, int]) -> None:
        raw = [name.replace(SPACE, " ").encode() if name in pieces else b"" for name in names]
        for value, i in enumerate(self.of_byte.tolist()):
            raw[i] = bytes([value])
        self.bytes, self.bounds = np.frombuffer(b"".join(raw), np.uint8), ta.offsets([len(r) for r in raw])
        self.opens_with_space = np.array([name in pieces and name.startswith(SPACE) for name in names])

    def symbols_of(self, points: np.ndarray) -> np.ndarray:
        """Symbol of each character; -1 where no piece holds it."""
        at = np.minimum(np.searchsorted(self._letters, points), len(self._letters) - 1)
        return np.where(self._letters[at] == points, self._letter_ids[at], -1).astype(np.int32)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair forms, ``size`` if only a longer piece holds the pair, NEVER if none does."""
        return self._pairs.find(left, right)

    def rank(self, joined: np.ndarray) -> np.ndarray:
        """Merge order of what ``joined`` gave; NEVER for pairs that form no piece."""
        return self._rank[np.minimum(joined, self.size)]


def merge(vocabulary: Vocabulary, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each character the symbol that begins there once all merges are done; GONE inside symbols.

    ``bounds`` are the words' offsets in ``points``. Characters that no piece holds are -1.
    """
    final = np.full(len(points), GONE, np.int32)
    symbol, place = vocabulary.symbols_of(points), np.arange(len(points))
    joined = np.full(len(points), NEVER, np.int32)
    joined[:-1] = vocabulary.joined(symbol[:-1], symbol[1:])
    joined[bounds[1:] - 1] = NEVER
    while len(symbol):
        closes = joined == NEVER
        starts = np.flatnonzero(np.concatenate([[True], closes[:-1]]))
        rank = vocabulary.rank(joined)
        least = np.minimum.reduceat(rank, starts)
        size = np.diff(np.append(starts, len(symbol)))
        done = np.repeat(least == NEVER, size)
        final[place[done]] = symbol[done]
        best = np.repeat(least, size)
        picks = np.flatnonzero((rank == best) & ~done)
        if not len(picks):
            break
        # Of pairs that overlap, the left one merges.
        begins = np.concatenate([[True], np.diff(picks) > 1])
        first = picks[begins][np.cumsum(begins) - 1]
        picks = picks[(picks - first) % 2 == 0]
        new, limit = joined[picks], best[picks]
        follows = np.concatenate([[False], np.diff(picks) == 2])
        before = np.where(follows, picks - 2, picks - 1)
        has_left = (picks > 0) & ~closes[picks - 1]
        left = np.where(follows, np.concatenate([new[:1], new[:-1]]), symbol[before])
        on_left = vocabulary.joined(np.where(has_left, left, -1), new)
        after = np.minimum(picks + 2, len(symbol) - 1)
        on_right = vocabulary.joined(new, np.where(closes[picks + 1], -1, symbol[after]))
        # A merge that makes a pair of the same or a lesser rank goes last in its segment's round.
        urgent = (np.minimum(vocabulary.rank(on_left), vocabulary.rank(on_right)) <= limit).astype(np.int64)
        earlier = np.cumsum(urgent) - urgent
        segment = np.searchsorted(starts, picks, "right")
        opens = np.concatenate([[True], np.diff(segment) > 0])
        now = earlier == earlier[opens][np.cumsum(opens) - 1]
        picks, has_left = picks[now], has_left[now]
        symbol[picks], joined[picks] = new[now], on_right[now]
        joined[before[now][has_left]] = on_left[now][has_left]
        stays = ~done
        stays[picks + 1] = False
        symbol, place, joined = symbol[stays], place[stays], joined[stays]
    return final


class Numbers(dict):
    """Gives each new key the next number from 0."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def marked(text: str) -> str:
    """The text as pieces spell it: with a space before its first word, and all spaces marked."""
    return SPACE + text.replace(" ", SPACE) if text else ""


class SentenceCodec:
    """Encoder and decoder for one model; remembers the words it has met."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        full = f"{SPACE}{{{self._vocabulary.most_spaces}}}(?={SPACE})|" if self._spaces_fill_pieces() else ""
        self._words = re.compile(f"{full}{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self._next_word = re.compile(f"(?<!{SPACE}){SPACE}")
        self._forget()

    def _spaces_fill_pieces(self) -> bool:
        """Whether a run of spaces always fills the longest piece of spaces first, so that it can be cut there."""
        most = self._vocabulary.most_spaces
        counts = np.arange(1, 2 * most + 1)
        found = merge(self._vocabulary, np.full(counts.sum(), ord(SPACE), np.uint32), ta.offsets(counts))
        rests = [row[row != GONE].tolist() for row in np.split(found, np.cumsum(counts)[:-1])] if most else []
        return bool(most) and all(rests[most + k] == rests[most - 1] + rests[k] for k in range(most))

    def _forget(self) -> None:
        self._rows = Numbers()
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each with the end id, and the texts' offsets in them."""
        found, counts = [np.zeros(0, np.int32)], np.ones(len(texts), np.int64)
        for first, end in ta.slices(texts):
            # A long text is a slice of its own, taken in parts; the texts of other slices have one part each.
            parts = [self._words.findall(marked(t)) for t in texts[first:end]] if end - first > 1 else None
            for lists in [parts] if parts else ([words] for words in self._parts(marked(texts[first]))):
                ids, lengths = self._encode_words(lists)
                found.append(ids)
                counts[first : first + len(lists)] += lengths
        bounds = ta.offsets(counts)
        ids = np.full(bounds[-1], self._vocabulary.end_id, np.int32)
        inner = np.ones(len(ids), bool)
        inner[bounds[1:] - 1] = False
        ids[inner] = np.concatenate(found)
        return ids, bounds

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The words of a text, about a million characters' worth at a time."""
        at = 0
        while at < len(text):
            cut = self._next_word.search(text, at + ta.SLICE_CHARS)
            end = cut.start() if cut else len(text)
            yield self._words.findall(text, at, end)
            at = end

    def _encode_words(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each list has."""
        if len(self._rows) > REMEMBERED:
            self._forget()
        known, bounds = len(self._rows), ta.offsets([len(words) for words in lists])
        rows = np.fromiter(map(self._rows.__getitem__, chain.from_iterable(lists)), np.int64, bounds[-1])
        if new := list(islice(reversed(self._rows), len(self._rows) - known)):
            self._learn(new[::-1])
        ids, at = ta.ragged_take(self._ids, self._bounds, rows)
        return ids, np.diff(at[bounds])

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, in the order of their numbers."""
        vocabulary = self._vocabulary
        points, bounds = ta.code_points(words)
        symbols = merge(vocabulary, points, bounds)
        begins = np.flatnonzero(symbols != GONE)
        symbols = symbols[begins]
        # Characters without a piece become the ids of their bytes.
        spelt = (symbols < 0) | (symbols >= vocabulary.size)
        letters = [chr(c).encode() for c in points[begins[spelt]].tolist()]
        lengths = np.ones(len(symbols), np.int64)
        lengths[spelt] = [len(raw) for raw in letters]
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(spelt, lengths)] = vocabulary.of_byte[np.frombuffer(b"".join(letters), np.uint8)]
        ends = ta.offsets(lengths)[np.searchsorted(begins, bounds[1:])]
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + ends])
        self._ids = np.concatenate([self._ids, ids])

    def decode(self, ids: np.ndarray) -> str:
        """Text of one document's ids; the space before its first word is none of the text."""
        vocabulary = self._vocabulary
        raw = ta.ragged_take(vocabulary.bytes, vocabulary.bounds, ids)[0].tobytes()
        shown = np.flatnonzero(vocabulary.bounds[ids + 1] > vocabulary.bounds[ids])[:1]
        if len(shown) and vocabulary.opens_with_space[ids[shown[0]]]:
            raw = raw[1:]
        return raw.decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> SentenceCodec:
    """The worker's codec for a model; built once."""
    return SentenceCodec(model)


class SentenceTokenizer:
    """Column functions for one SentencePiece BPE model.

    The driver reads the file and broadcasts it; its size doesn't depend on the
    documents. Strings of special pieces in a text are ordinary text.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        with open(model_file, "rb") as file:
            self._model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """array<int> with the text's ids and the end id; NULL counts as an empty text."""
        model = self._model

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            ids, bounds = codec(model.value).encode(texts.fill_null("").to_pylist())
            return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text that the ids stand for; NULL counts as no ids."""
        model = self._model

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            bounds = ta.offsets(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            return pa.array([codec(model.value).decode(flat[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())

        return decoded(ids)
