"""Which waiting orders the stock in hand can serve, first come, first served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.sequences import running_sums_before
from parcelflow.plans.curation import curated_inventory_frame, curated_orders_frame

# Orders without a time queue behind all others, by order id: each id is a second after this moment.
UNTIMED_MICROS = 3 * 10**17
LARGEST_ID = 10**11
QUEUE_BUCKET_SECONDS = 3600


def allocated(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pending orders of ``orders`` with the units that each gets of its item's stock.

    An item's queue is summed up by the hour, so that a best-seller's orders are
    spread over tasks. Missing and negative quantities and stocks count as 0.
    """
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("bigint")
    last_id = F.coalesce("order_id", F.lit(2**63 - 1))
    place = F.greatest(F.least(last_id, F.lit(LARGEST_ID)), F.lit(0)) * 1_000_000
    queue = orders.where((F.col("status") == "pending") & F.col("item_id").isNotNull()).select(
        "order_id",
        "item_id",
        "order_ts",
        units.alias("ordered_units"),
        F.coalesce("order_ts", F.timestamp_micros(place + UNTIMED_MICROS)).alias("_turn"),
        last_id.alias("_id"),
    )
    queue = running_sums_before(
        queue, "item_id", ["_turn", "_id"], "_turn", ["ordered_units"], bucket_seconds=QUEUE_BUCKET_SECONDS
    )
    stock = inventory.groupBy("item_id").agg(F.greatest(F.max("stock_level"), F.lit(0)).alias("_stock"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - F.col("prior_ordered_units"), F.lit(0))
    served = queue.join(stock, "item_id", "left").withColumn("allocated_units", F.least("ordered_units", left).cast("bigint"))
    return served.select(
        "order_id", "item_id", "order_ts", "ordered_units", "allocated_units",
        (F.col("ordered_units") - F.col("allocated_units")).alias("missing_units"),
    )


def allocate_stock(spark: SparkSession, d: str) -> DataFrame:
    """Units that every pending order gets of the stock in hand, and those it misses."""
    return allocated(curated_orders_frame(spark, d), curated_inventory_frame(spark, d))
