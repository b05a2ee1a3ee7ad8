"""The four curation jobs and their entry point.

Each job is a pure DataFrame function (``curate_*``) plus a runner that picks
its input, writes the next version of the curated table and reads it back with declared types. Downstream jobs read upstream curated tables, so
the order is orders -> status -> GPS; inventory is independent.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.geo import valid_coordinates
from parcelflow.functions.money import order_value
from parcelflow.functions.status import (
    canonical_event_status,
    canonical_order_status,
    is_test_order,
)
from parcelflow.functions.text import title_case
from parcelflow.functions.times import (
    parse_event_time,
    parse_iso_timestamp,
    reformat_last_update,
)
from parcelflow.layout import Layout
from parcelflow.session import prepare_session
from parcelflow.operators.dedupe import first_per_key
from parcelflow.operators.joins import keep_known, skew_aware_left_join
from parcelflow.sinks.files import count_while_writing
from parcelflow.sinks.versioned import current_path, write_next
from parcelflow.sources import landed
from parcelflow.sources.files import read_curated

log = logging.getLogger(__name__)

ORDER_TIEBREAK = ["customer_id", "item_id", "quantity", "price", "status", "order_ts"]


# --- pure transforms -------------------------------------------------------


def pick_order_rows(raw: DataFrame) -> DataFrame:
    """One row per order_id: latest parsed order_ts (NULL last), then the raw columns.

    Adds ``parsed_ts``. NULL order ids form one group.
    """
    parsed = raw.withColumn("parsed_ts", parse_iso_timestamp("order_ts"))
    ordering = [F.col("parsed_ts").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ORDER_TIEBREAK
    ]
    return first_per_key(parsed, ["order_id"], ordering)


def curate_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate, drop test orders, canonicalise status, parse time, price the order.

    Deduplication runs before the test filter, so a test survivor removes
    its order.
    """
    survivors = pick_order_rows(raw).where(~is_test_order("status"))
    return survivors.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "customer_id",
        F.col("item_id").cast("bigint").alias("item_id"),
        "quantity",
        "price",
        canonical_order_status("status").alias("status"),
        F.col("parsed_ts").alias("order_ts"),
        "source_file",
        order_value("quantity", "price").alias("total_order_value"),
    )


def curate_inventory(raw: DataFrame) -> DataFrame:
    """Clean names and categories, default stock to 0, flag empty stock, reformat times."""
    stock = F.coalesce(F.col("stock_level"), F.lit(0))
    return raw.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        title_case("name").alias("name"),
        title_case("category").alias("category"),
        "warehouse",
        stock.cast("int").alias("stock_level"),
        reformat_last_update("last_update").alias("last_update"),
        (stock == 0).alias("stock_alert_flag"),
    )


def canonical_status_events(raw: DataFrame) -> DataFrame:
    """Status rows with canonical status and strict UTC time (no validation, no sort)."""
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "courier_id",
        canonical_event_status("status").alias("status"),
        parse_event_time("ts").alias("ts"),
    )


def curate_status_events(raw: DataFrame, order_ids: DataFrame, sort: bool = True) -> DataFrame:
    """Events of known orders, canonicalised, as the order timeline (order_id, ts)."""
    kept = keep_known(raw, order_ids.select("order_id").distinct(), "order_id")
    events = canonical_status_events(kept)
    return events.orderBy("order_id", "ts") if sort else events


def valid_pings(raw: DataFrame) -> DataFrame:
    """GPS rows with usable coordinates and ``event_time`` (strict, may be NULL)."""
    return raw.where(valid_coordinates("lat", "lon")).select(
        "courier_id", "lat", "lon", parse_event_time("ts").alias("event_time")
    )


def curate_gps_events(raw: DataFrame, status: DataFrame, **skew) -> DataFrame:
    """Valid pings paired with every status row of the same courier, whatever the time, by courier and time.

    An unmatched ping (NULL courier included) appears once with NULL status
    columns. The join is many-to-many, so a busy courier is split over tasks.
    """
    right = status.select("courier_id", "order_id", "status", "ts")
    # The position splits the many pings of one courier that have no time.
    order = ["courier_id", "event_time", "lat", "lon"]
    return skew_aware_left_join(valid_pings(raw), right, "courier_id", order, **skew).select(
        *schemas.column_names(schemas.CURATED_GPS)
    )


# --- lazily composed inputs for reports ---------------------------------------


def newest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return landed.newest_snapshot(landed.read_landed(spark, tables_dir, landed.ORDERS))


def newest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return landed.newest_snapshot(landed.read_landed(spark, tables_dir, landed.INVENTORY))


def curated_orders_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """curate_orders over the newest snapshot, not written."""
    return curate_orders(newest_orders(spark, tables_dir))


def curated_inventory_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_inventory(newest_inventory(spark, tables_dir))


def curated_status_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """curate_status_events over all landed status rows, unsorted and not written."""
    raw = landed.read_landed(spark, tables_dir, landed.STATUS)
    return curate_status_events(raw, curated_orders_frame(spark, tables_dir), sort=False)



# --- jobs ---------------------------------------------------------------------
#
# Each takes the rows to curate, e.g. ``read_newest`` of a landing folder; without
# them it reads the landed tables of the layout.


def _write_and_reload(df: DataFrame, layout: Layout, name: str, schema, rows_in: int) -> tuple[DataFrame, int, int]:
    counted, obs = count_while_writing(df, f"curated_{name}")
    path = write_next(counted, layout.curated(name), layout.curated_format)
    rows_out = int(obs.get.get("rows", 0) or 0)
    log.info("curated %s: %d rows read, %d rows written to %s", name, rows_in, rows_out, path)
    return read_curated(df.sparkSession, path, schema, layout.curated_format), rows_in, rows_out


def curated_table(spark: SparkSession, layout: Layout, name: str, schema) -> DataFrame:
    """The newest complete version of a curated table; an error if there is none yet."""
    path = current_path(spark, layout.curated(name))
    if path is None:
        raise FileNotFoundError(f"no curated {name} in {layout.curated(name)}")
    return read_curated(spark, path, schema, layout.curated_format)


def orders_job(
    spark: SparkSession, layout: Layout, raw: DataFrame | None = None
) -> tuple[DataFrame, int, int]:
    raw = newest_orders(spark, layout.tables_dir) if raw is None else raw
    return _write_and_reload(curate_orders(raw), layout, "orders", schemas.CURATED_ORDERS, raw.count())


def inventory_job(
    spark: SparkSession, layout: Layout, raw: DataFrame | None = None
) -> tuple[DataFrame, int, int]:
    raw = newest_inventory(spark, layout.tables_dir) if raw is None else raw
    return _write_and_reload(curate_inventory(raw), layout, "inventory", schemas.CURATED_INVENTORY, raw.count())


def status_job(
    spark: SparkSession, layout: Layout, raw: DataFrame | None = None
) -> tuple[DataFrame, int, int]:
    raw = landed.read_landed(spark, layout.tables_dir, landed.STATUS) if raw is None else raw
    orders = curated_table(spark, layout, "orders", schemas.CURATED_ORDERS)
    return _write_and_reload(
        curate_status_events(raw, orders), layout, "status", schemas.CURATED_STATUS, raw.count()
    )


def gps_job(
    spark: SparkSession, layout: Layout, raw: DataFrame | None = None, **skew
) -> tuple[DataFrame, int, int]:
    raw = landed.read_landed(spark, layout.tables_dir, landed.GPS) if raw is None else raw
    status = curated_table(spark, layout, "status", schemas.CURATED_STATUS)
    return _write_and_reload(
        curate_gps_events(raw, status, **skew), layout, "gps", schemas.CURATED_GPS, raw.count()
    )


def run_curate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the newest orders snapshot and return the written table."""
    return orders_job(spark, Layout.for_tables(spark, tables_dir))[0]


def run_curate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the newest inventory export and return the written table."""
    return inventory_job(spark, Layout.for_tables(spark, tables_dir))[0]


def run_curate_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate orders, then the status timeline validated against them."""
    layout = Layout.for_tables(spark, tables_dir)
    orders_job(spark, layout)
    return status_job(spark, layout)[0]


def run_curate_gps_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate orders and status, then the courier GPS table."""
    layout = Layout.for_tables(spark, tables_dir)
    orders_job(spark, layout)
    status_job(spark, layout)
    return gps_job(spark, layout)[0]


CURATE_ALL_SCHEMA = "dataset string, rows_in bigint, rows_out bigint"


def curate_all(spark: SparkSession, layout: Layout) -> list[tuple[str, int, int]]:
    """Run the four jobs in dependency order; the first failure stops the rest."""
    report = []
    for name, job in (
        ("orders", orders_job),
        ("inventory", inventory_job),
        ("status", status_job),
        ("gps", gps_job),
    ):
        _, rows_in, rows_out = job(spark, layout)
        report.append((name, int(rows_in), int(rows_out)))
    return report


def run_curate_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point of the batch side; one row of read and written counts per dataset."""
    layout = Layout.for_tables(spark, tables_dir)
    return spark.createDataFrame(curate_all(spark, layout), CURATE_ALL_SCHEMA)
