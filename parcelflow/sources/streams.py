"""Unbounded message sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelflow.schemas import MESSAGE


# Names that brokers' connectors give to a message's columns.
BROKER_COLUMNS = {
    "message_id": ["message_id", "messageId", "key"],
    "publish_time": ["publish_time", "publishTime", "publish_timestamp", "timestamp"],
    "payload": ["payload", "data", "value"],
}


def as_messages(rows: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """A broker's rows as (message_id, publish_time, payload), typed; its other columns are dropped.

    ``names`` says which column is which, where it isn't one of the usual names.
    """
    columns = []
    for field in MESSAGE.fields:
        known = [names[field.name]] if names and field.name in names else BROKER_COLUMNS[field.name]
        found = next((name for name in known if name in rows.columns), None)
        if found is None:
            raise ValueError(f"no column for {field.name} among {rows.columns}")
        columns.append(F.col(f"`{found}`").cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def read_event_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    schema: StructType | None = MESSAGE,
    options: dict | None = None,
) -> DataFrame:
    """A subscription's messages as a stream, with the columns of its source.

    Files landed by a broker export are read with the file source; a deployment
    passes ``fmt="kafka"`` (or another connector) and its options instead.
    ``as_messages`` gives a broker's columns the names that the jobs use.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None and fmt not in ("kafka", "rate"):
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()
