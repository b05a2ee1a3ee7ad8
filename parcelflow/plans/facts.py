"""One reporting table of all orders, so that analysts need no joins of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import title_case
from parcelflow.layout import Layout
from parcelflow.operators.asof import asof_join
from parcelflow.plans.couriers import tracked_pings
from parcelflow.plans.curation import curated_orders_frame, curated_status_frame
from parcelflow.plans.orders import order_lifecycles
from parcelflow.plans.snapshots import item_representatives
from parcelflow.plans.trips import trips
from parcelflow.sinks.versioned import write_next
from parcelflow.sources import landed

ITEM = ["item_name", "category", "warehouse"]


def items_as_ordered(orders: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """``orders`` with name, category and warehouse of the item as they were when it was ordered.

    They come from the newest stamped export up to the order's time that holds
    the item; for orders before all of them, or without a time, from the oldest.
    """
    known = item_representatives(raw_inventory).select(
        "item_id",
        "stamp",
        "source_file",
        title_case("name").alias("item_name"),
        title_case("category").alias("category"),
        "warehouse",
    )
    item = F.struct(*ITEM)
    then = asof_join(
        orders, known.withColumn("_then", item), "item_id", "order_ts", "stamp", ["_then"], [F.col("source_file")]
    )
    oldest = known.groupBy("item_id").agg(F.min_by(item, F.struct("stamp", "source_file")).alias("_oldest"))
    found = then.join(oldest, "item_id", "left").withColumn("_item", F.coalesce("_then", "_oldest"))
    return found.select(*orders.columns, "_item.*")


def facts(orders: DataFrame, events: DataFrame, raw_inventory: DataFrame, trip_pings: DataFrame) -> DataFrame:
    """One row per curated order with item, courier, stage times, distance ridden and value; what is missing is NULL."""
    delivered = events.where((F.col("status") == "delivered") & F.col("ts").isNotNull())
    earliest = F.max(F.struct((-F.unix_micros("ts")).alias("early"), "courier_id"))
    couriers = delivered.groupBy("order_id").agg(earliest["courier_id"].alias("courier_id"))
    stages = order_lifecycles(orders, events).select("order_id", "first_pickup", "first_delivered", "delivery_minutes")
    described = items_as_ordered(orders, raw_inventory)
    for part in (couriers, stages, trips(events, trip_pings).select("order_id", "distance_km")):
        described = described.join(part, "order_id", "left")
    return described.select(
        "order_id", "customer_id", "item_id", *ITEM, "quantity", "status", "order_ts", "total_order_value",
        "courier_id", "first_pickup", "first_delivered", "delivery_minutes", "distance_km",
    )


def delivery_facts(spark: SparkSession, d: str) -> DataFrame:
    """Write the next version of the reporting table and return it."""
    layout = Layout.for_tables(spark, d)
    rows = facts(
        curated_orders_frame(spark, d),
        curated_status_frame(spark, d),
        landed.read_landed(spark, d, landed.INVENTORY),
        tracked_pings(landed.read_landed(spark, d, landed.TRIP_GPS)),
    )
    return spark.read.parquet(write_next(rows, layout.curated("delivery_facts")))
