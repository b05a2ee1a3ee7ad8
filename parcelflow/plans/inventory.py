"""Reports over the curated inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans.curation import curated_inventory_frame
from parcelflow.session import prepare_session


def stock_by_warehouse(inventory: DataFrame) -> DataFrame:
    """Rows, items, units, alerts and negative stock per warehouse text (NULL one row)."""
    return inventory.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("item_id").alias("items"),
        F.sum("stock_level").cast("bigint").alias("total_stock"),
        F.count(F.when(F.col("stock_alert_flag"), F.lit(1))).alias("alerts"),
        F.count(F.when(F.col("stock_level") < 0, F.lit(1))).alias("negative_rows"),
    )


def warehouse_stock_summary(spark: SparkSession, d: str) -> DataFrame:
    """Stock position per warehouse from the curated inventory."""
    prepare_session(spark)
    return stock_by_warehouse(curated_inventory_frame(spark, d))
