"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash. Numbers and units may change
freely, as equal ones in a question are often unrelated, but each name must
stand for one name in the document wherever it occurs. Runs of plain words are
joined as well, whatever their case, and need no such check.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.bloom import might_contain, seen_filters

WINDOW_WORDS = 8
# Thirteen words in a row are as many windows of eight words.
LEAST_WINDOWS = 6
RUN_WORDS = 13
LEAST_LITERALS = 4
FILTER_BITS = 1 << 24

# A value's two lowest bits.
NUMBER, NAME, UNIT = 1, 2, 3
# Kinds of template windows by what a capitalised word that opens a sentence is; a run's kind is its number of words.
OPENERS_LITERAL, OPENERS_NAMES = 0, -1
ITEM_RUNS = range(1, RUN_WORDS + 1)
UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound "
    "pounds ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day "
    "days week weeks month months year years dollar dollars euro euros cent cents percent degrees mph kmh w kw v hz"
).split()


def _unit_hashes() -> np.ndarray:
    points, bounds = ta.code_points(UNITS)
    return ta.span_hashes(points, bounds[:-1], bounds[1:])


def typed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-case hash, type, opener, offsets) of the words of all texts; the type is 0 for literal words.

    A word that starts with a digit is a number, and a unit word after it a
    unit. A capital letter inside a sentence begins a name. At a sentence's
    start it may or may not; such words are marked as openers.
    """
    points, bounds = ta.code_points(texts)
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, bool), bounds * 0
    low, kind = ta.lower_case()[points], ta.kinds()[points]
    inside = (kind == ta.LETTER) | (kind == ta.NUMBER)
    digit = kind == ta.NUMBER
    inside[1:-1] |= ((points[1:-1] == ord(".")) | (points[1:-1] == ord(","))) & digit[:-2] & digit[2:]
    starts, ends = ta.runs(inside, bounds)
    literal = ta.span_hashes(low, starts, ends)
    at = np.searchsorted(starts, bounds)
    types = np.zeros(len(starts), np.uint8)
    types[kind[starts] == ta.NUMBER] = NUMBER
    # A sentence starts at the text's start and where a full stop or line end lies since the last word.
    stops = np.isin(points, np.array([ord(c) for c in ".!?:;\n"], np.uint32))
    passed = np.concatenate([[0], np.cumsum(stops)])
    opens = np.ones(len(starts), bool)
    opens[1:] = passed[starts[1:]] > passed[ends[:-1]]
    opens[at[:-1][at[:-1] < len(starts)]] = True
    capital = low[starts] != points[starts]
    types[capital & ~opens] = NAME
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = types[:-1] == NUMBER
    types[after_number & ~opens & np.isin(literal, _unit_hashes())] = UNIT
    return literal, types, capital & opens, at


def _spans(words: np.ndarray, at: np.ndarray, size: int, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, text) of every ``size`` consecutive words."""
    counts = np.maximum(np.diff(at) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(counts.sum()) - np.repeat(ta.offsets(counts)[:-1], counts)
    begin = at[owner] + first
    return ta.mixed(ta.span_hashes(words, begin, begin + size) + np.uint64(kind % 256)), first, owner


def windows(texts: Sequence[str], sizes: Sequence[int] | None = None, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(hash, first word, text, kind, values) of the texts' windows, text by text.

    These are the template windows with enough literal words, and the runs of
    as many plain words as ``sizes`` has; without ``sizes``, of as many as an
    item is found by. Only those that the filter ``wanted`` may contain, if given.
    """
    literal, types, openers, at = typed_words(texts)
    parts = []
    for kind, typed in ((OPENERS_LITERAL, types), (OPENERS_NAMES, np.where(openers, NAME, types).astype(np.uint8))):
        hashes, first, owner = _spans(np.where(typed > 0, ta.mixed(typed), literal), at, WINDOW_WORDS, kind)
        begin, literals = at[owner] + first, ta.offsets(typed == 0)
        near = literals[begin + WINDOW_WORDS] - literals[begin] >= LEAST_LITERALS
        if wanted is not None:
            near &= might_contain(wanted, hashes)
        values = np.where(typed > 0, literal & ~np.uint64(3) | typed, 0).astype(np.uint64)
        parts.append((hashes[near], first[near], owner[near], kind, values[begin[near][:, None] + np.arange(WINDOW_WORDS)]))
    for size in ITEM_RUNS if sizes is None else sizes:
        hashes, first, owner = _spans(literal, at, size, size)
        near = might_contain(wanted, hashes) if wanted is not None else np.ones(len(hashes), bool)
        if sizes is None:
            near &= np.minimum(np.diff(at), RUN_WORDS)[owner] == size
        elif size < RUN_WORDS:
            # A whole item; one place in each text is enough.
            places = np.flatnonzero(near)
            near[:] = False
            near[places[np.unique(hashes[places] + ta.mixed(owner[places]), return_index=True)[1]]] = True
        parts.append((hashes[near], first[near], owner[near], size, np.zeros((near.sum(), WINDOW_WORDS), np.uint64)))
    kinds = np.repeat([p[3] for p in parts], [len(p[0]) for p in parts]).astype(np.int32)
    hashes, first, owner, values = (np.concatenate([p[k] for p in parts]) for k in (0, 1, 2, 4))
    order = np.argsort(owner, kind="stable")
    return hashes[order], first[order], owner[order], kinds[order], values[order]


_WINDOWS = "array<struct<hash: bigint, first: int, kind: int, values: array<bigint>>>"


def _window_lists(texts: pa.Array, sizes: Sequence[int] | None = None, wanted: np.ndarray | None = None) -> pa.Array:
    """Each text's ``windows``; NULL has none."""
    all_texts, parts, counts = texts.fill_null("").to_pylist(), [], [np.zeros(0, np.int64)]
    for begin, end in ta.slices(all_texts, ta.SHORT_SLICE_CHARS):
        hashes, first, owner, kinds, values = windows(all_texts[begin:end], sizes, wanted)
        parts.append((hashes, first, kinds, values))
        counts.append(np.bincount(owner, minlength=end - begin))
    empty = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, WINDOW_WORDS), np.uint64))]
    hashes, first, kinds, values = (np.concatenate(x) for x in zip(*(parts or empty), strict=True))
    ends = np.arange(len(hashes) + 1, dtype=np.int32) * WINDOW_WORDS
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))
    rows = pa.StructArray.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(kinds), lists], ["hash", "first", "kind", "values"]
    )
    return pa.ListArray.from_arrays(pa.array(ta.offsets(np.concatenate(counts)).astype(np.int32)), rows)


def _window_column(text: Column, sizes: Sequence[int] | None = None, wanted=None) -> Column:
    """The text's windows; only those that the broadcast filter ``wanted`` may contain, if one is given."""

    @F.arrow_udf(_WINDOWS)
    def found(texts: pa.Array) -> pa.Array:
        return _window_lists(texts, sizes, wanted and wanted.value)

    return found(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, windows, same_values) of each document's benchmark items.

    An item (item_id, text) is in a document (doc_id, text) if at least six of
    its windows of eight template words, or all if it has fewer, occur there at
    one distance from their places in the item, and if its names correspond
    one to one to those of the document. Thirteen plain words in a row are
    enough, whatever their case, and so are all words of a shorter item, even
    if it has only one. ``same_values`` tells a literal copy
    from a question with new values. Items without words or
    without an id and NULL texts match nothing. Documents are told apart by
    doc_id and the text's hash, so repeated rows have one result.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", _window_column(F.col("text")).alias("found"))
    items = items.where(F.size("found") > 0)
    hashes = F.transform("found", lambda w: w["hash"])
    once, _ = seen_filters(items.select(hashes.alias("hashes")), FILTER_BITS)
    sizes = [row[0] for row in items.select(F.explode("found.kind").alias("kind")).where("kind > 0").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(once)
    questions = items.select("item_id", "found", F.explode("found").alias("item"))
    alike = F.size(F.filter("found", lambda w: w["kind"] == F.col("item.kind")))
    least = F.when(F.col("item.kind") > 0, 1).otherwise(F.least(F.lit(LEAST_WINDOWS), alike))
    questions = questions.select("item_id", "item", least.alias("_least"))
    passages = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_window_column(F.col("text"), sizes, wanted)).alias("doc")
    )
    pairs = passages.join(questions, F.col("doc.hash") == F.col("item.hash"))
    # Of each window, the pairs of values at its placeholders.
    both = F.zip_with("item.values", "doc.values", lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    values = F.filter(both, lambda v: v["old"] != 0)
    aligned = pairs.groupBy(
        "doc_id", "text_hash", "item_id", "item.kind", "_least", (F.col("doc.first") - F.col("item.first")).alias("_shift")
    ).agg(F.countDistinct("item.first").alias("windows"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    # Neither name of a pair may occur in another pair.
    names = F.filter("values", lambda v: v["old"].bitwiseAND(3) == NAME)
    steady = F.size(names) == F.least(*[F.size(F.array_distinct(names[side])) for side in ("old", "new")])
    same = F.forall("values", lambda v: v["old"] == v["new"])
    found = F.when((F.col("windows") >= F.col("_least")) & steady, F.col("windows"))
    # A run can match where template windows around it show a changed value.
    places = aligned.groupBy("doc_id", "text_hash", "item_id", "_shift").agg(F.max(found).alias("windows"), F.min(same).alias("same"))
    return (
        places.where("windows IS NOT NULL")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max("windows").alias("windows"), F.max("same").alias("same_values"))
    )
