"""Joins: existence tests and a skew-aware many-to-many left join."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import stored

# What one task of the skew-aware join takes: left rows, and pairs.
ROWS_PER_TASK = 2_000_000
PAIRS_PER_TASK = 20_000_000
# Shorter ranges make the tasks of the skew-aware join more even.
RANGES_PER_TASK = 8


def keep_known(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a semi join; repeats kept)."""
    return df.join(keys.select(key), key, "left_semi")


def drop_known(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or absent from ``keys`` (an anti join)."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """``left.join(right, key, "left")`` in the order of ``left_order``, its output dealt evenly over tasks.

    ``left_order`` begins with ``key``. The left rows are first cut into short
    ranges of that order. Ranges that follow each other then make up a task, as
    many as have ``pairs_per_task`` pairs or ``rows_per_task`` rows together,
    whichever keys they belong to. Right rows are copied to each task that has
    their key, and pairs arise only there, in order: what is moved, sorted or
    kept on disk are rows of the two inputs, never pairs.
    """
    spark = left.sparkSession
    rights = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rights"))
    # A row with few pairs or none takes its share of a task, too.
    least = math.ceil(pairs_per_task / rows_per_task)
    work = F.sum(F.col("_lefts") * F.greatest("_rights", F.lit(least)))
    lefts = left.groupBy(key).agg(F.count("*").alias("_lefts"))
    total = lefts.join(rights, key, "left").agg(work).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / pairs_per_task))

    ranges = left.repartitionByRange(tasks * RANGES_PER_TASK, *left_order)
    ranges = stored(ranges.withColumn("_range", F.spark_partition_id()), "ranges")
    held = ranges.groupBy("_range", key).agg(F.count("*").alias("_lefts")).join(rights, key, "left")
    sizes = held.groupBy("_range").agg(work.alias("work")).orderBy("_range").collect()
    before = itertools.accumulate((size["work"] for size in sizes), initial=0)
    dealt = pa.table({
        "_range": pa.array([size["_range"] for size in sizes], pa.int32()),
        "_task": pa.array([start * tasks // total for _, start in zip(sizes, before)], pa.int32()),
    })
    placed = ranges.join(F.broadcast(spark.createDataFrame(dealt)), "_range").drop("_range")

    copies = right.join(placed.select("_task", key).distinct(), key).repartitionById(tasks, "_task")
    ordered = placed.repartitionById(tasks, "_task").sortWithinPartitions("_task", *left_order)
    # Spark drops a sort right below a join, but not below a counter.
    ordered = ordered.observe("left rows", F.count("*").alias("rows"))
    others = [c for c in right.columns if c != key]
    return ordered.join(copies.hint("merge"), ["_task", key], "left").select(*left.columns, *others)
