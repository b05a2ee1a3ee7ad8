"""How long couriers carried orders on each day, and how many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.plans.curation import curated_status_frame
from parcelflow.session import prepare_session

CARRYING = ("picked_up", "in_transit")
CLOSING = ("delivered", "cancelled")
# Without news an order counts as carried for this long.
LONGEST_HOLD = "INTERVAL 2 HOURS"
MINUTE = 60_000_000


def held_orders(events: DataFrame) -> DataFrame:
    """(order_id, courier_id, start, end): who carried an order, and when.

    Whoever sent a pick-up or transit event holds the order until its next
    event, for two hours at most and never after it was first closed. Of
    several couriers at one time the greatest id holds it.
    """
    order = Window.partitionBy("order_id")
    times = events.where(F.col("ts").isNotNull() & F.col("status").isin(*CARRYING, *CLOSING)).groupBy("order_id", "ts").agg(
        F.max(F.when(F.col("status").isin(*CARRYING), F.col("courier_id"))).alias("courier_id"),
        F.max(F.when(F.col("status").isin(*CLOSING), F.col("ts"))).alias("_closed"),
    )
    spans = times.withColumns({"_next": F.lead("ts").over(order.orderBy("ts")), "_end": F.min("_closed").over(order)})
    held = F.col("courier_id").isNotNull() & (F.col("_end").isNull() | (F.col("ts") < F.col("_end")))
    end = F.least("_next", F.col("ts") + F.expr(LONGEST_HOLD))
    return spans.where(held).select("order_id", "courier_id", F.col("ts").alias("start"), end.alias("end"))


def workload(events: DataFrame) -> DataFrame:
    """Busy time, held time, orders and most orders at once per courier and UTC date."""
    day = F.expr("INTERVAL 1 DAY")
    dates = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")), day)
    parts = held_orders(events).withColumn("work_date", F.explode(dates)).select(
        "courier_id",
        "work_date",
        "order_id",
        F.greatest("start", F.col("work_date").cast("timestamp")).alias("start"),
        F.least("end", F.col("work_date").cast("timestamp") + day).alias("end"),
    )
    # Every hold begins with one order more and ends with one less; at one time, ends come first.
    changes = parts.select(
        "courier_id", "work_date", "order_id",
        F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("_c"),
    ).select("courier_id", "work_date", "order_id", F.unix_micros("_c.at").alias("at"), "_c.change")
    shift = Window.partitionBy("courier_id", "work_date").orderBy("at", "change", "order_id")
    carried = changes.withColumns(
        {
            "held": F.sum("change").over(shift.rowsBetween(Window.unboundedPreceding, 0)),
            "lasts": F.coalesce(F.lead("at").over(shift) - F.col("at"), F.lit(0)),
        }
    )
    return carried.groupBy("courier_id", "work_date").agg(
        (F.sum(F.when(F.col("held") > 0, F.col("lasts")).otherwise(0)) / MINUTE).alias("busy_minutes"),
        (F.sum(F.col("held") * F.col("lasts")) / MINUTE).alias("order_minutes"),
        F.size(F.collect_set("order_id")).cast("bigint").alias("orders"),
        F.max("held").alias("max_orders"),
    )


def courier_workload(spark: SparkSession, d: str) -> DataFrame:
    """How long every courier carried orders on each day, and how many at once."""
    prepare_session(spark)
    return workload(curated_status_frame(spark, d))
