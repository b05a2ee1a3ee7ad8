"""Removal of lines that other documents hold too, with two Bloom filters.

One filter holds the hashes of all lines, the other those seen in a second
document. Lines outside the second filter are unique for certain and never
leave their task; only suspected repeats are shuffled, to confirm them exactly
and to find the first document that holds each.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.bloom import might_contain, seen_filters
from parcelflow.session import stored

KEY_CHARS = 10
# 8 MB a filter. More distinct lines than about ten million only mean more suspects.
FILTER_BITS = 1 << 26
LAST_ID = 2**63 - 1

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """Each line without outer white space and with A-Z in lower case; NULL if shorter than ``KEY_CHARS``."""
    keys = F.transform(F.split(text, "\n", -1), lambda x: F.translate(F.btrim(x, F.lit(_BLANKS)), _UPPER, _LOWER))
    return F.transform(keys, lambda k: F.when(F.char_length(k) >= KEY_CHARS, k))


def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    kept, counts, dropped = [], [], []
    for text, drop in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
        counts.append(text.count("\n") + 1)
        dropped.append(len(drop or ()))
        if drop:
            gone = set(drop)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    arrays = [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document's copy of each repeated line.

    A line's key is the line without outer white space, A-Z in lower case.
    Keys of at least ten characters that two or more doc_ids hold lose their
    lines in all documents but the one with the least doc_id; lines repeated
    inside that document stay. Other lines stay in order. A NULL text counts as
    one empty line and becomes an empty text; a NULL doc_id counts as one
    document after all others. Other columns are kept; ``n_lines`` (before) and
    ``n_dropped`` are added and replace columns of those names.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    keys = rows.select("doc", F.xxhash64("text").alias("text_hash"), line_keys(F.col("text")).alias("keys"))
    hashes = F.transform("keys", lambda k: F.when(k.isNotNull(), F.xxhash64(k)))
    _, twice = seen_filters(keys.select(hashes.alias("hashes")), FILTER_BITS)
    repeats = docs.sparkSession.sparkContext.broadcast(twice)

    @F.arrow_udf("array<boolean>")
    def suspected(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        found = might_contain(repeats.value, flat.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found & flat.is_valid().to_numpy(zero_copy_only=False)))

    # Two hashes with different seeds stand for a key, so that no two keys meet.
    marks = F.transform("keys", lambda k: F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b")))
    suspects = (
        keys.select("doc", "text_hash", marks.alias("marks"), suspected(hashes).alias("suspected"))
        .select("doc", "text_hash", F.posexplode(F.arrays_zip("marks", "suspected")).alias("line", "found"))
        .where("found.suspected")
        .select("doc", "text_hash", "line", "found.marks.a", "found.marks.b")
    )
    # Read from a table of its own, this side lets the join split a line that very many documents hold.
    holders = stored(
        suspects.groupBy("a", "b")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where(F.col("first") < F.col("last")),
        "repeated_lines",
    )
    drops = (
        suspects.join(holders, ["a", "b"])
        .where(F.col("doc") != F.col("first"))
        .groupBy("doc", "text_hash")
        .agg(F.collect_set("line").alias("drops"))
    )
    kept = (
        rows.withColumn("text_hash", F.xxhash64("text"))
        .join(drops, ["doc", "text_hash"], "left")
        .select("row", F.arrow_udf(_without, "struct<text: string, n_lines: bigint, n_dropped: bigint>")("text", "drops").alias("kept"))
    )
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    named = {c: F.col("kept")[c].alias(c) for c in ("text", "n_lines", "n_dropped")}
    return kept.select(*others, *named.values())
