"""Stock against sales: what inventory exports leave unexplained, and how much will be ordered next."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.plans.curation import curated_orders_frame
from parcelflow.plans.snapshots import item_representatives
from parcelflow.session import prepare_session, stored
from parcelflow.sources import landed

WEEK_MICROS = 7 * 86400 * 1_000_000
# Demand this many weeks old counts half as much as that of today.
HALF_LIFE_WEEKS = 4.0
# Orders of more units than this share of the item's orders have are bulk orders.
USUAL_SHARE = 0.99


def unexplained_stock(raw_inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock change of every item between neighbouring exports, less the units delivered in between.

    An item has a row for each pair of neighbouring exports that both hold it.
    ``unexplained`` is positive for goods received and negative for missing ones.
    """
    files = landed.stamped_files(raw_inventory).where(F.col("stamp").isNotNull())
    in_order = Window.orderBy("stamp", "source_file")
    exports = files.select(
        "source_file",
        F.row_number().over(in_order).alias("export"),
        F.col("stamp").alias("period_start"),
        F.lead("stamp").over(in_order).alias("period_end"),
    )
    stock = item_representatives(raw_inventory).select(
        "item_id", "source_file", F.coalesce("stock_level", F.lit(0)).cast("int").alias("stock_before")
    )
    by_item = Window.partitionBy("item_id").orderBy("export")
    changes = (
        stock.join(exports, "source_file")
        .withColumn("_next", F.lead("export").over(by_item))
        .withColumn("stock_after", F.lead("stock_before").over(by_item))
        .where(F.col("_next") == F.col("export") + 1)
    )
    sold = orders.where((F.col("status") == "delivered") & F.col("order_ts").isNotNull() & F.col("item_id").isNotNull())
    # Periods are looked up by day, so that an order meets only the few that touch its own.
    days = F.sequence(F.to_date("period_start"), F.to_date("period_end"))
    periods = exports.where(F.col("period_end").isNotNull()).select(
        "export", "period_start", "period_end", F.explode(days).alias("_day")
    )
    within = (F.col("order_ts") >= F.col("period_start")) & (F.col("order_ts") < F.col("period_end"))
    units = (
        sold.join(periods, (F.to_date("order_ts") == F.col("_day")) & within)
        .groupBy("item_id", "export")
        .agg(F.sum("quantity").cast("bigint").alias("_units"))
    )
    delivered = F.coalesce("_units", F.lit(0))
    return changes.join(units, ["item_id", "export"], "left").select(
        "item_id",
        "period_start",
        "period_end",
        "stock_before",
        "stock_after",
        delivered.alias("units_delivered"),
        (F.col("stock_after").cast("bigint") - F.col("stock_before") + delivered).alias("unexplained"),
    )


def stock_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Stock changes between inventory exports that deliveries do not explain."""
    prepare_session(spark)
    return unexplained_stock(landed.read_landed(spark, d, landed.INVENTORY), curated_orders_frame(spark, d))


def forecast_demand(orders: DataFrame) -> DataFrame:
    """Units of every item in the week after the last order, and the same forecast for the last week.

    A forecast is the item's mean weekly units so far, older weeks counting
    less. Rare bulk orders do not recur, so an order counts with no more units
    than ``USUAL_SHARE`` of the item's orders have. The forecast for the last week
    (``tested_units``) sees only what was ordered before it.
    """
    wanted = (F.col("status") != "cancelled") & F.col("item_id").isNotNull() & F.col("order_ts").isNotNull()
    demand = stored(
        orders.where(wanted).select(
            "item_id", F.unix_micros("order_ts").alias("at"), F.coalesce("quantity", F.lit(0)).alias("units")
        ),
        "demand",
    )
    last = demand.agg(F.max("at")).first()[0] or 0
    weeks_ago = (F.lit(last) - F.col("at")) / F.lit(WEEK_MICROS)
    earlier = weeks_ago >= 1
    first = demand.agg(F.max(weeks_ago)).first()[0]
    usual = demand.groupBy("item_id").agg(
        F.percentile_approx(F.when(earlier, F.col("units")), USUAL_SHARE).alias("usual_before"),
        F.percentile_approx("units", USUAL_SHARE).alias("usual"),
    )

    def weekly(known: F.Column, most: str, since: int) -> F.Column:
        """Discounted units of the ``known`` orders per discounted week, from ``since`` weeks ago back to the first order."""
        discounted = F.least("units", most) * F.pow(F.lit(0.5), (weeks_ago - since) / HALF_LIFE_WEEKS)
        span = max((first or 0) - since, 1)
        weeks = (1 - 0.5 ** (span / HALF_LIFE_WEEKS)) * HALF_LIFE_WEEKS / math.log(2)
        return F.greatest(F.coalesce(F.sum(F.when(known, discounted)), F.lit(0.0)) / weeks, F.lit(0.0))

    return demand.join(usual, "item_id").groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(~earlier, F.col("units"))), F.lit(0)).cast("bigint").alias("last_week_units"),
        weekly(earlier, "usual_before", since=1).alias("tested_units"),
        weekly(F.lit(True), "usual", since=0).alias("next_week_units"),
    )


def item_demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Units of every item expected to be ordered in the coming week."""
    prepare_session(spark)
    return forecast_demand(curated_orders_frame(spark, d))
