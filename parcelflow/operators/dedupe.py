"""One row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``ordering`` (NULL keys form one group).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key. The limit sorts
    what its task has read, and a task reads at least one row group of a file,
    which may hold millions of rows; so rows are dealt evenly before.
    """
    df = df.repartition(*df.columns)
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def asc_nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
