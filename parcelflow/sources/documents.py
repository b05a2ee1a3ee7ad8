"""Document collections (JSON exports or a connector for a live store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_documents(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "json",
    schema: StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Whole collection; columns are the union of keys and absent keys are NULL.

    Without ``schema`` the union is inferred (one extra pass); a declared
    schema avoids it.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def drop_internal_id(df: DataFrame) -> DataFrame:
    """Removes the store's ``_id`` when present."""
    return df.drop("_id")
