"""Mergeable summaries: heavy hitters and a stratified sample with exact quotas."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a key, with estimated counts.

    Spark's frequent-items sketch is merged map-side and holds a fixed number
    of counters, enough for errors far below a tenth of ``min_share``; keys
    whose share is less than 0.95 of ``min_share`` are not reported.
    """
    counters = 1 << math.ceil(math.log2(100 / min_share))
    top = F.expr(f"approx_top_k({key}, {math.ceil(1 / min_share) + 1}, {counters})")
    found = df.where(F.col(key).isNotNull()).agg(F.count("*").alias("_rows"), top.alias("_top"))
    return (
        found.select("_rows", F.inline("_top"))
        .select(F.col("item").alias(key), F.col("count").cast("double").alias("est_count"), (F.col("count") / F.col("_rows")).alias("est_share"))
        .where(F.col("est_share") >= 0.95 * min_share)
    )


def _uniform(seed: int, cols: Sequence[F.Column]) -> F.Column:
    """Deterministic uniform value in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 40)).cast("double") / float(1 << 40)


def stratified_sample(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int = 42,
    buckets: int = 256,
) -> DataFrame:
    """Sample ``fraction`` of each key's rows, at least one row per key.

    A key with n rows gets K = max(1, floor(fraction * n + V)) rows, V uniform
    in [0, 1), so |K - fraction * n| < 1 and every row is equally likely. The
    rows of a key are spread over hash buckets; bucket quotas come from a
    running total over the bucket counts (one small row per key and bucket),
    so no task ever holds all rows of a busy key. A fixed seed gives the same
    sample.
    """
    row_cols = [F.col(c) for c in df.columns]
    rows = df.withColumn("_b", F.pmod(F.xxhash64(F.lit(seed + 1), *row_cols), F.lit(buckets))).withColumn(
        "_u", _uniform(seed, row_cols)
    )
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w_key = Window.partitionBy(key)
    w_run = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    v = _uniform(seed + 2, [F.col(key)])
    counts = (
        counts.withColumn("_n", F.sum("_nb").over(w_key))
        .withColumn("_s", F.coalesce(F.sum("_nb").over(w_run), F.lit(0)))
        .withColumn("_v", v)
        .withColumn("_k", F.greatest(F.lit(1), F.floor(F.lit(fraction) * F.col("_n") + F.col("_v"))))
    )

    def quota(m: F.Column) -> F.Column:
        return F.floor(F.col("_k") * m / F.col("_n") + F.col("_v"))

    counts = counts.withColumn(
        "_take", quota(F.col("_s") + F.col("_nb")) - quota(F.col("_s"))
    ).select(key, "_b", "_take")
    ranked = rows.join(counts, [key, "_b"], "inner")
    w = Window.partitionBy(key, "_b").orderBy("_u", *df.columns)
    return (
        ranked.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= F.col("_take"))
        .select(*df.columns)
    )
