"""Relational tables over JDBC, read in parallel over a key range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties=None):
    """(min, max) of a numeric key, computed by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Every row and column of a SQL table.

    With ``partition_column`` the key range is split into ``num_partitions``
    strides read concurrently; rows outside the bounds (and NULL keys) still
    land in the first and last strides, so nothing is lost.
    """
    properties = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = key_bounds(spark, url, table, partition_column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=properties,
    )
