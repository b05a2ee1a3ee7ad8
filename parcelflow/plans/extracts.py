"""Full extracts of a relational table and a document collection into stamped CSV.

The source is any DataFrame: ``sources.jdbc.scan_table`` for a database read
in parallel over a key range, ``sources.documents.scan_documents`` for a
collection. Each extract adds ``<prefix>_<yyyyMMdd_HHmmss>`` next to earlier
ones, records a manifest entry, and returns the snapshot as read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.sinks.files import write_snapshot
from parcelflow.sources.documents import drop_internal_id
from parcelflow.sources.files import read_csv_typed

log = logging.getLogger(__name__)

ORDERS_PREFIX = "orders_data"
INVENTORY_PREFIX = "inventory_data"

INVENTORY_SNAPSHOT = schemas._schema(
    *[(f.name, f.dataType) for f in schemas.RAW_INVENTORY.fields],
    ("tags", schemas.StringType()),
)


@dataclass
class Extract:
    path: str
    rows: int
    preview: list[Row]
    snapshot: DataFrame


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """The listed columns in order; absent ones become typed NULLs, others are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _shown(path: str, rows: int, snapshot: DataFrame, preview_rows: int) -> Extract:
    """The finished extract, with its first rows in the log."""
    preview = snapshot.limit(preview_rows).collect()
    log.info("extracted %d rows to %s, for example:\n%s", rows, path, "\n".join(map(str, preview)))
    return Extract(path, rows, preview, snapshot)


def extract_orders(source: DataFrame, folder: str, stamp: str | None = None, preview_rows: int = 5) -> Extract:
    """Snapshot every row and column of the orders table."""
    table = conform_columns(source, schemas.RAW_ORDERS)
    path, rows = write_snapshot(table, folder, ORDERS_PREFIX, stamp)
    return _shown(path, rows, read_csv_typed(source.sparkSession, path, schemas.RAW_ORDERS, multi_line=True), preview_rows)


def extract_inventory(
    source: DataFrame, folder: str, stamp: str | None = None, preview_rows: int = 3
) -> Extract:
    """Snapshot every item document without ``_id``; lists become compact JSON text."""
    docs = drop_internal_id(source)
    if "tags" in docs.columns:
        docs = docs.withColumn("tags", F.when(F.col("tags").isNotNull(), F.to_json("tags")))
    table = conform_columns(docs, INVENTORY_SNAPSHOT)
    path, rows = write_snapshot(table, folder, INVENTORY_PREFIX, stamp)
    return _shown(path, rows, read_csv_typed(source.sparkSession, path, INVENTORY_SNAPSHOT, multi_line=True), preview_rows)
