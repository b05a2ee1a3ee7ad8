"""MinHash fingerprints of documents, their likeness, and near-duplicate groups from signature bands."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta
from parcelflow.llm.neardup import SHINGLE_WORDS, SKETCH, THRESHOLD, band_keys, text_key
from parcelflow.llm.neargroups import near_groups
from parcelflow.session import stored

PERMUTATIONS = 128
_RANDOM = np.random.default_rng(20)
# h -> a * h + b modulo 2**32 with an odd a permutes the 32-bit hashes.
_FACTORS = _RANDOM.integers(0, 1 << 31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS).astype(np.uint32)


def signatures(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least permuted shingle hashes (a row a text), the shingles, and the texts' offsets in them.

    A text without words has a row of zeros.
    """
    hashes, bounds = ta.shingles(*ta.words(texts), SHINGLE_WORDS)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(texts), PERMUTATIONS), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(PERMUTATIONS):
            out[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], bounds[full])
    return out, short, bounds


def short_forms(found: np.ndarray) -> np.ndarray:
    """The low byte of each signature value: enough to compare two fingerprints."""
    return found.astype(np.uint8)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles, 0 to 1, of rows of short forms."""
    equal = (one == other).mean(axis=1)
    return np.clip((equal - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def _sketch(texts: pa.Array) -> pa.Array:
    rows = []
    all_texts = texts.to_pylist()
    for first, end in ta.slices(all_texts):
        found, shingles, bounds = signatures(all_texts[first:end])
        keys = band_keys(found)
        for k in range(end - first):
            own = np.unique(shingles[bounds[k] : bounds[k + 1]]).view(np.int32)
            rows.append({"bands": keys[k] if len(own) else [], "shingles": own})
    return pa.array(rows, pa.struct([("bands", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32()))]))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every row: documents joined by signature bands and verified Jaccard similarity.

    Texts are linked if they share a band of five signature values and at least
    0.8 of their five-word shingles. ``class_id`` is the least doc_id of the
    group, NULL if none has one. A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sketches = stored(
        docs.select("doc_id", text_key(text).alias("text_key"), F.arrow_udf(_sketch, SKETCH)(text).alias("_sketch")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "_sketch.bands", "_sketch.shingles"
        ),
        "sketches",
    )
    rows = sketches.select("row", "doc_id").join(near_groups(sketches, THRESHOLD), "row")
    return rows.join(rows.groupBy("group").agg(F.min("doc_id").alias("class_id")), "group").select("doc_id", "class_id")


# --- successive documents ---------------------------------------------------------

_LEAST = -(2**63)
# More ranges than partitions, so that hashing spreads them evenly.
_RANGES_PER_PART = 4
_SAMPLE_PER_RANGE = 10


def with_next(docs: DataFrame, each: Callable[[list[str], list[str]], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``each(texts, next_texts)`` for all rows of ``docs`` (doc_id, text) in descending doc_id order.

    The document after the last is the first. Rows with one id follow each
    other in the order of their texts; a NULL id comes last, a NULL text counts
    as empty. The ids are cut into ranges at actual ids, drawn from the hash
    order of all ids; the document that starts a range also ends the range
    before it, so one shuffle brings every document together with its next.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_LEAST)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("key")
    drawn = sorted(r["key"] for r in ids.orderBy(F.xxhash64("key"), "key").limit(parts * _RANGES_PER_PART * _SAMPLE_PER_RANGE).collect())
    top = ids.agg(F.max("key")).first()[0]
    heads = sorted({*drawn[_SAMPLE_PER_RANGE - 1 :: _SAMPLE_PER_RANGE], *([] if top is None else [top])})
    limits = np.array(heads, np.int64)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, keys.to_numpy()).astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str, bool]] = []
        chars = 0
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("key", "text", "borrowed"))
            for row in zip(*columns, strict=True):
                held.append(row)
                chars += len(row[1])
                if chars >= ta.SLICE_CHARS:
                    yield from results(held)
                    held, chars = [row], len(row[1]) if len(row[1]) < ta.SLICE_CHARS else 0
        yield from results(held)

    def results(held: list[tuple[int, str, bool]]) -> Iterator[pa.RecordBatch]:
        pairs = [(a, b) for a, b in zip(held[:-1], held[1:], strict=True) if not a[2]]
        if pairs:
            made = each([a[1] for a, _ in pairs], [b[1] for _, b in pairs])
            keys = pa.array([None if a[0] == _LEAST else a[0] for a, _ in pairs], pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": keys} | made)

    own = F.struct(F.col("_range").alias("part"), F.lit(False).alias("borrowed"))
    before = F.struct(((F.col("_range") + 1) % max(1, len(heads))).alias("part"), F.lit(True).alias("borrowed"))
    placed = rows.withColumn("_range", range_of("key")).select(
        "key", "text", F.inline(F.when(F.col("key").isin(heads), F.array(own, before)).otherwise(F.array(own)))
    )
    ordered = placed.repartition("part").sortWithinPartitions("part", "borrowed", F.desc("key"), "text")
    return ordered.mapInArrow(run, f"doc_id long, {schema}")
