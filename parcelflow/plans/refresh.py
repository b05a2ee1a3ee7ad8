"""One run over the whole project: snapshot the sources, land the messages, curate what has landed.

Every step can be repeated. A snapshot that the manifest already lists is not
taken again, the message jobs go on from their checkpoints, and a curated table
is replaced only by a complete one. So a run that was stopped or failed
anywhere is resumed by running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.layout import Layout
from parcelflow.plans import curation
from parcelflow.plans.extracts import Extract, extract_inventory, extract_orders
from parcelflow.sources.files import read_manifest, read_newest
from parcelflow.streaming.jobs import GPS, STATUS, land_messages, landed_batches

REPORT = "dataset string, rows_landed bigint, rows_rejected bigint, rows_curated bigint"


def take_snapshots(
    states: Iterable[tuple[str, DataFrame]], folder: str, extract: Callable[[DataFrame, str, str], Extract]
) -> None:
    """Extract each state of a source that has no snapshot with its stamp (``yyyyMMdd_HHmmss``) yet."""
    taken: set[str] | None = None
    for stamp, table in states:
        if taken is None:
            manifest = read_manifest(table.sparkSession, folder)
            taken = {row[0][-len(stamp) :] for row in manifest.select("path").collect()}
        if stamp not in taken:
            extract(table, folder, stamp)


def _rejected(spark: SparkSession, quarantine: str) -> int:
    try:
        return spark.read.parquet(quarantine).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def refresh(
    layout: Layout,
    orders: Iterable[tuple[str, DataFrame]],
    items: Iterable[tuple[str, DataFrame]],
    status_messages: DataFrame,
    gps_messages: DataFrame,
    seconds: float | None = None,
) -> DataFrame:
    """Bring everything below ``layout`` up to date; report landed, rejected and curated rows of each dataset.

    ``orders`` and ``items`` are (stamp, table) pairs, one for each state of the
    orders table and the item collection to take a snapshot of. The messages
    are streams with a broker's columns; each is read for ``seconds`` and then
    drained. The first failure stops the run.
    """
    spark = gps_messages.sparkSession
    folders = {"orders": layout.landing("orders"), "inventory": layout.landing("inventory")}
    take_snapshots(orders, folders["orders"], extract_orders)
    take_snapshots(items, folders["inventory"], extract_inventory)
    folders["status"] = land_messages(layout, status_messages, STATUS, seconds)
    folders["gps"] = land_messages(layout, gps_messages, GPS, seconds)

    curated = {
        "orders": curation.orders_job(spark, layout, read_newest(spark, folders["orders"], schemas.RAW_ORDERS)),
        "inventory": curation.inventory_job(spark, layout, read_newest(spark, folders["inventory"], schemas.RAW_INVENTORY)),
    }
    # Status events are checked against the orders just curated, and pings get the status events just curated.
    curated["status"] = curation.status_job(spark, layout, landed_batches(spark, folders["status"], schemas.RAW_STATUS))
    curated["gps"] = curation.gps_job(spark, layout, landed_batches(spark, folders["gps"], schemas.RAW_GPS))

    report = []
    for name, (_, _, rows) in curated.items():
        landed = read_manifest(spark, folders[name]).agg(F.sum("rows")).first()[0] or 0
        report.append((name, landed, _rejected(spark, layout.quarantine(f"ingest_{name}")), rows))
    return spark.createDataFrame(report, REPORT)
