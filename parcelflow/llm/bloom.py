"""Bloom filters over 64-bit hashes, filled where the data lies and merged block by block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.textarrays import mixed

PROBES = 3


def positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash, one row a probe. ``bits`` is a power of two."""
    first = mixed(hashes)
    step = (first >> np.uint64(32)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((first + probes * step) & np.uint64(bits - 1)).astype(np.int64)


def might_contain(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been added; ``filled`` has a byte for eight bits."""
    at = positions(hashes, 8 * len(filled))
    return ((filled[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def add(filled: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to a filter in place."""
    at = positions(hashes, 8 * len(filled)).ravel()
    np.bitwise_or.at(filled, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


BLOCK_BYTES = 1 << 15


def seen_filters(hashes: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of ``bits`` bits over the rows' hashes: those in any row, those in two or more.

    ``hashes`` has one column, array<long>; an array's repeats count once.
    Neither filter misses a hash. Every task fills a pair of filters, which
    are merged block by block on the executors: a bit that two tasks have set
    in the first filter is set in the second. Only the result, of a size that
    does not depend on the data, comes to the driver.
    """
    column = hashes.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            flat = batch.column(column).flatten().drop_null().to_numpy(zero_copy_only=False).view(np.uint64)
            distinct, counts = np.unique(flat, return_counts=True)
            add(twice, distinct[(counts > 1) | might_contain(once, distinct)])
            add(once, distinct)
        for block in range(0, len(once), BLOCK_BYTES):
            part = slice(block, block + BLOCK_BYTES)
            if once[part].any():
                yield _blocks(block // BLOCK_BYTES, once[part], twice[part])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, once, twice = 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                one, two = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
                if once is None:
                    block, once, twice = row["block"], one.copy(), two.copy()
                else:
                    twice |= two | (once & one)
                    once |= one
        yield _blocks(block, once, twice)

    distinct = hashes.select(F.array_distinct(column).alias(column))
    merged = distinct.mapInArrow(fill, _BLOCKS).groupBy("block").applyInArrow(merge, _BLOCKS)
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row["block"] * BLOCK_BYTES
        once[at : at + len(row["once"])] = np.frombuffer(row["once"], np.uint8)
        twice[at : at + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return once, twice


_BLOCKS = "block int, once binary, twice binary"


def _blocks(block: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array([block], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])]
    return pa.RecordBatch.from_arrays(arrays, ["block", "once", "twice"])


def filtered(rows: DataFrame, column: str, filled: np.ndarray) -> DataFrame:
    """Rows whose value (long) the filter may contain: all that were added, and few others."""
    shared = rows.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def near(values: pa.Array) -> pa.Array:
        return pa.array(might_contain(shared.value, values.to_numpy(zero_copy_only=False).view(np.uint64)))

    return rows.where(near(column))
