"""Near-duplicate documents by ProbMinHash over weighted word shingles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.neargroups import near_groups
from parcelflow.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
REGISTERS = 128
# Two texts of similarity J share one of the 25 buckets with equal weights with probability 1 - (1 - J^5)^25: 0.9999 at 0.8.
BAND_REGISTERS = 5
_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.iinfo(np.uint64).max


def weighted_shingles(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, the texts' offsets in them, and how often each occurs in its text."""
    hashes, bounds = ta.shingles(*ta.words(texts), size)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    # One sort by text and shingle: the upper 24 bits hold the text, the others the shingle.
    keys = np.sort(owners << np.uint64(40) | hashes >> np.uint64(24))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(fresh)
    distinct = keys[at]
    starts = np.searchsorted(distinct, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(40))
    return distinct & np.uint64((1 << 40) - 1), starts, np.diff(np.append(at, len(keys)))


def registers(shingles: np.ndarray, bounds: np.ndarray, weights: np.ndarray, size: int = REGISTERS) -> np.ndarray:
    """ProbMinHash registers, one row a text; 0 throughout for a text without shingles.

    Every shingle arrives again and again at random registers, at the times of
    a Poisson process whose rate is its weight; a register keeps the shingle
    that arrives first. Two texts agree in a register with the probability
    Jaccard similarity of their weighted shingles. A shingle is given up once
    its next arrival is later than all that its text's registers hold.
    """
    texts = len(bounds) - 1
    first = np.full(texts * size, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    seeds, rates, now, arrivals, done = ta.mixed(shingles), weights, np.zeros(len(shingles)), 1, 0
    marks = seeds & np.uint64(0xFFFFFFFF)
    while len(seeds):
        steps = np.arange(done + 1, done + arrivals + 1, dtype=np.uint64) * np.uint64(_STEP)
        draws = ta.mixed(seeds[:, None] + steps)
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rates[:, None]
        times = now[:, None] + np.cumsum(waits, axis=1)
        # Positive floats order as their bits do, so one integer holds time and shingle.
        packed = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | marks[:, None]
        chosen = ((draws & np.uint64(2047)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, (owner[:, None] * size + chosen).ravel(), packed.ravel())
        latest = (first.reshape(texts, size).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        # An empty register's bits are no number; it waits for ever.
        latest = np.where(np.isnan(latest), np.inf, latest)
        now = times[:, -1]
        active = now <= latest[owner]
        seeds, rates, now, owner, marks = seeds[active], rates[active], now[active], owner[active], marks[active]
        done, arrivals = done + arrivals, min(2 * arrivals, 64)
    found = first.reshape(texts, size)
    return np.where(found == _EMPTY, 0, found & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def band_keys(found: np.ndarray, width: int = BAND_REGISTERS) -> np.ndarray:
    """Bucket keys, one row a text: a hash of each ``width`` registers and their place."""
    bands = found.shape[1] // width
    groups = found[:, : bands * width].reshape(-1, bands, width).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), groups.shape[:2])
    for k in range(width):
        keys = ta.mixed(keys * np.uint64(_STEP) + groups[:, :, k])
    return keys.view(np.int64)


SKETCH = "struct<bands: array<bigint>, shingles: array<int>>"


def _buckets(shingles: np.ndarray, bounds: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bucket keys of all texts, and how many each text has.

    Links are verified without regard to repeats, so a text that repeats
    shingles is also put where it belongs with equal weights. Any other text
    has the same buckets either way.
    """
    weighted = band_keys(registers(shingles, bounds, 1 + np.log(times)))
    equal = weighted.copy()
    repeating = np.flatnonzero(np.diff(ta.offsets(times > 1)[bounds]))
    if len(repeating):
        own, at = ta.ragged_take(shingles, bounds, repeating)
        equal[repeating] = band_keys(registers(own, at, np.ones(len(own))))
    full = (np.diff(bounds) > 0)[:, None]
    used = np.concatenate([np.broadcast_to(full, weighted.shape), full & (equal != weighted)], axis=1)
    return np.concatenate([weighted, equal], axis=1)[used], used.sum(axis=1)


def _sketch(texts: pa.Array) -> pa.Array:
    all_texts = texts.to_pylist()
    bands, sizes, sets, counts = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int32)], []
    for first, end in ta.slices(all_texts, ta.SHORT_SLICE_CHARS):
        shingles, bounds, times = weighted_shingles(all_texts[first:end], SHINGLE_WORDS)
        keys, each = _buckets(shingles, bounds, times)
        bands.append(keys)
        sizes.append(each)
        sets.append(shingles.astype(np.uint32).view(np.int32))
        counts.append(np.diff(bounds))
    lists = [
        pa.ListArray.from_arrays(pa.array(ta.offsets(np.concatenate(n)).astype(np.int32)), pa.array(np.concatenate(v)))
        for v, n in ((bands, sizes), (sets, counts))
    ]
    return pa.StructArray.from_arrays(lists, ["bands", "shingles"])


def text_key(text) -> F.Column:
    """128 bits that tell texts apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, keep) of every row of ``docs`` (doc_id, text).

    Documents belong to one group if a chain of pairs connects them in which
    each pair shares at least 0.8 of its distinct five-word shingles, or is
    equal. A text of fewer words is one shingle. A NULL text counts as empty;
    texts without words are grouped only with equal ones. ``class_id`` is the
    group's least doc_id, NULL if none has one; ``keep`` is true for one row of
    each group, with that doc_id. Repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    sketches = stored(
        docs.select("doc_id", text_key(text).alias("text_key"), F.arrow_udf(_sketch, SKETCH)(text).alias("_sketch")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "_sketch.bands", "_sketch.shingles"
        ),
        "sketches",
    )
    groups = stored(near_groups(sketches, THRESHOLD), "groups")
    rows = sketches.select("row", "doc_id", "text_key").join(groups, "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first, "group").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("keep")
    )
