"""Reports over curated orders and curated status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.status import event_stage_rank
from parcelflow.operators.joins import drop_known
from parcelflow.plans.curation import (
    curated_inventory_frame,
    curated_orders_frame,
    curated_status_frame,
)
from parcelflow.session import prepare_session
from parcelflow.sources import landed

MONEY = "decimal(31,2)"


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c: F.Column) -> F.Column:
    return F.sum(c).cast(MONEY)


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --- pure reports -------------------------------------------------------------


def summarize_order_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum(F.col("total_order_value")).alias("total_value"),
        _count_if(F.col("total_order_value").isNull()).alias("missing_value"),
    )


def daily_value(orders: DataFrame) -> DataFrame:
    delivered = F.col("status") == "delivered"
    return orders.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(delivered).alias("delivered"),
        _count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.coalesce(_money_sum(F.col("total_order_value")), _zero_money()).alias("total_value"),
        F.coalesce(
            _money_sum(F.when(delivered, F.col("total_order_value"))), _zero_money()
        ).alias("delivered_value"),
    )


def daily_cancellations(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_ts").isNotNull())
        .groupBy(F.to_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("orders"))
    )


def summarize_customers(orders: DataFrame) -> DataFrame:
    delivered = F.col("status") == "delivered"
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _count_if(delivered).alias("delivered"),
            F.coalesce(
                _money_sum(F.when(delivered, F.col("total_order_value"))), _zero_money()
            ).alias("delivered_value"),
            F.min("order_ts").alias("first_order"),
            F.max("order_ts").alias("last_order"),
        )
        .withColumn("returning", F.col("orders") >= 2)
    )


def estimate_daily_customers(orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct customers per day with a HyperLogLog++ sketch (relative error ~rsd)."""
    return (
        orders.where(F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers"),
        )
    )


def rank_top(df: DataFrame, ordering: list, n: int) -> DataFrame:
    """First ``n`` rows under ``ordering`` with a 1-based ``rank`` (top-k, then rank)."""
    top = df.orderBy(*ordering).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def top_items(orders: DataFrame, n: int = 20) -> DataFrame:
    per_item = (
        orders.where(
            (F.col("status") == "delivered")
            & F.col("item_id").isNotNull()
            & F.col("total_order_value").isNotNull()
        )
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            _money_sum(F.col("total_order_value")).alias("value"),
        )
    )
    ranked = rank_top(per_item, [F.col("value").desc(), F.col("item_id").asc()], n)
    return ranked.select("rank", "item_id", "orders", "units", "value")


def demand_vs_stock(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    demand = (
        orders.where((F.col("status") == "pending") & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("pending_orders"),
            F.sum("quantity").cast("bigint").alias("pending_units"),
        )
    )
    stock = inventory.groupBy("item_id").agg(F.max("stock_level").alias("stock_level"))
    joined = demand.join(stock, "item_id", "left")
    gap = F.col("pending_units") - F.col("stock_level")
    return joined.select(
        "item_id",
        "pending_orders",
        "pending_units",
        F.col("stock_level").cast("int").alias("stock_level"),
        F.when(F.col("stock_level").isNull(), F.col("pending_units"))
        .otherwise(F.greatest(gap, F.lit(0)))
        .cast("bigint")
        .alias("shortfall"),
    )


def sales_by_category(orders: DataFrame, items: DataFrame) -> DataFrame:
    delivered = orders.where(F.col("status") == "delivered")
    categories = items.select("item_id", "category")
    joined = delivered.join(categories, "item_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum(F.col("total_order_value")).alias("value"),
        F.countDistinct("item_id").alias("items"),
    )


def _first_ts(status: str) -> F.Column:
    return F.min(F.when(F.col("status") == status, F.col("ts")))


def order_lifecycles(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per curated order with stage times, counts and final status."""
    timed = F.col("ts").isNotNull()
    per_order = events.groupBy("order_id").agg(
        _first_ts("picked_up").alias("first_pickup"),
        _first_ts("in_transit").alias("first_transit"),
        _first_ts("delivered").alias("first_delivered"),
        _first_ts("cancelled").alias("first_cancelled"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("courier_id").alias("couriers"),
        F.max_by(
            "status",
            F.when(timed, F.struct(F.col("ts"), event_stage_rank("status").alias("stage"))),
        ).alias("final_status"),
    )
    joined = orders.select("order_id", F.col("status").alias("order_status")).join(
        per_order, "order_id", "left"
    )
    minutes = (
        F.unix_micros("first_delivered") - F.unix_micros("first_pickup")
    ).cast("double") / F.lit(60_000_000.0)
    return joined.select(
        "order_id",
        "order_status",
        "first_pickup",
        "first_transit",
        "first_delivered",
        "first_cancelled",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("couriers", F.lit(0)).cast("bigint").alias("couriers"),
        minutes.alias("delivery_minutes"),
        "final_status",
    )


FUNNEL_STAGES = ["picked_up", "in_transit", "delivered", "cancelled"]


def funnel(orders: DataFrame, events: DataFrame) -> DataFrame:
    reached = events.groupBy("order_id").agg(
        *[F.max(F.col("status") == s).alias(s) for s in FUNNEL_STAGES]
    )
    per_order = orders.select("order_id").join(reached, "order_id", "left")
    totals = per_order.agg(
        F.count(F.lit(1)).alias("placed"),
        *[_count_if(F.col(s)).alias(s) for s in FUNNEL_STAGES],
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in ["placed", *FUNNEL_STAGES])
    long = totals.selectExpr("placed AS _placed", f"stack({1 + len(FUNNEL_STAGES)}, {stack}) AS (stage, orders)")
    return long.select(
        "stage",
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders").cast("double") / F.col("_placed")).alias("share"),
    )


def delivery_time_per_hour(lifecycles: DataFrame) -> DataFrame:
    done = lifecycles.where(F.col("delivery_minutes").isNotNull())
    return done.groupBy(F.hour("first_pickup").cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_minutes").alias("mean_minutes"),
        F.percentile("delivery_minutes", 0.5).alias("median_minutes"),
        F.max("delivery_minutes").alias("max_minutes"),
    )


def delivery_time_quantiles(lifecycles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pick-up date: exact count, approximate p50/p90/p99 (rank error <= 1/accuracy)."""
    done = lifecycles.where(F.col("delivery_minutes").isNotNull())
    q = F.percentile_approx("delivery_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        done.groupBy(F.to_date("first_pickup").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "pickup_date",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def orders_missing_events(orders: DataFrame, raw_status: DataFrame) -> DataFrame:
    return drop_known(orders, raw_status, "order_id").select("order_id", "status", "order_ts")


def sequence_violations(events: DataFrame) -> DataFrame:
    timed = F.col("ts").isNotNull()
    per_order = events.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(timed & (F.col("status") == "delivered"), F.col("ts"))).alias("first_delivered"),
        F.min(F.when(timed & (F.col("status") == "picked_up"), F.col("ts"))).alias("_first_pickup"),
        F.max(timed & (F.col("status") == "cancelled")).alias("_cancelled"),
    )
    has_delivery = F.col("first_delivered").isNotNull()
    no_pickup_before = F.col("_first_pickup").isNull() | (F.col("_first_pickup") > F.col("first_delivered"))
    kinds = F.filter(
        F.array(
            F.when(has_delivery & no_pickup_before, F.lit("delivered_without_pickup")),
            F.when(has_delivery & F.col("_cancelled"), F.lit("delivered_and_cancelled")),
        ),
        lambda k: k.isNotNull(),
    )
    return per_order.select(
        "order_id", F.explode(kinds).alias("violation"), "first_delivered", "events"
    )


def handovers(events: DataFrame) -> DataFrame:
    withc = events.where(F.col("courier_id").isNotNull())
    timed = F.col("ts").isNotNull()
    key = F.when(timed, F.struct(F.col("ts"), F.col("courier_id")))
    return (
        withc.groupBy("order_id")
        .agg(
            F.countDistinct("courier_id").alias("couriers"),
            F.min_by("courier_id", key).alias("first_courier"),
            F.max_by("courier_id", key).alias("last_courier"),
        )
        .where(F.col("couriers") >= 2)
    )


def top_couriers(events: DataFrame, n: int = 10) -> DataFrame:
    per_courier = (
        events.where((F.col("status") == "delivered") & F.col("courier_id").isNotNull())
        .groupBy("courier_id")
        .agg(F.countDistinct("order_id").alias("delivered_orders"))
    )
    ranked = rank_top(per_courier, [F.col("delivered_orders").desc(), F.col("courier_id").asc()], n)
    return ranked.select("rank", "courier_id", "delivered_orders")


def courier_outcomes(events: DataFrame) -> DataFrame:
    def distinct_orders(status: str) -> F.Column:
        return F.countDistinct(F.when(F.col("status") == status, F.col("order_id")))

    return (
        events.where(F.col("courier_id").isNotNull())
        .groupBy("courier_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            distinct_orders("delivered").alias("delivered_orders"),
            distinct_orders("cancelled").alias("cancelled_orders"),
            F.count(F.lit(1)).alias("events"),
            F.min("ts").alias("first_event"),
            F.max("ts").alias("last_event"),
        )
        .withColumn("cancel_rate", F.col("cancelled_orders").cast("double") / F.col("orders"))
    )


def orphan_events(raw_status: DataFrame, raw_orders: DataFrame) -> DataFrame:
    known = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orphans = drop_known(raw_status, known, "order_id")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("courier_id").alias("couriers"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


# --- queries over a folder of landed tables -------------------------------------


def _orders(spark: SparkSession, d: str) -> DataFrame:
    prepare_session(spark)
    return curated_orders_frame(spark, d)


def order_status_summary(spark: SparkSession, d: str) -> DataFrame:
    """Orders, units and value per canonical status."""
    return summarize_order_status(_orders(spark, d))


def daily_order_value(spark: SparkSession, d: str) -> DataFrame:
    """Daily count and value of curated orders, split by outcome."""
    return daily_value(_orders(spark, d))


def cancellation_rate_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Share of orders cancelled per order date."""
    return daily_cancellations(_orders(spark, d))


def customer_order_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per customer: orders, delivered value, first and last order."""
    return summarize_customers(_orders(spark, d))


def approx_distinct_customers_daily(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct customers per order date."""
    return estimate_daily_customers(_orders(spark, d))


def top_items_by_value(spark: SparkSession, d: str) -> DataFrame:
    """The 20 items with the greatest delivered value."""
    return top_items(_orders(spark, d))


def item_demand_vs_stock(spark: SparkSession, d: str) -> DataFrame:
    """Pending demand per item against curated stock."""
    return demand_vs_stock(_orders(spark, d), curated_inventory_frame(spark, d))


def category_sales(spark: SparkSession, d: str) -> DataFrame:
    """Delivered value and units per item category of the merged item table."""
    from parcelflow.plans.snapshots import merged_inventory_frame

    return sales_by_category(_orders(spark, d), merged_inventory_frame(spark, d))


def _events(spark: SparkSession, d: str) -> DataFrame:
    prepare_session(spark)
    return curated_status_frame(spark, d)


def lifecycle_frame(spark: SparkSession, d: str) -> DataFrame:
    return order_lifecycles(_orders(spark, d), _events(spark, d))


def order_lifecycle(spark: SparkSession, d: str) -> DataFrame:
    """One row per curated order with its stage times and delivery time."""
    return lifecycle_frame(spark, d)


def order_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Orders reaching each delivery stage."""
    return funnel(_orders(spark, d), _events(spark, d))


def delivery_time_by_hour(spark: SparkSession, d: str) -> DataFrame:
    """Delivery minutes by pick-up hour: mean, median and max."""
    return delivery_time_per_hour(lifecycle_frame(spark, d))


def approx_delivery_time_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50/p90/p99 delivery minutes per pick-up date."""
    return delivery_time_quantiles(lifecycle_frame(spark, d))


def orders_without_events(spark: SparkSession, d: str) -> DataFrame:
    """Curated orders no status event mentions."""
    raw_status = landed.read_landed(spark, d, landed.STATUS)
    return orders_missing_events(_orders(spark, d), raw_status)


def status_sequence_violations(spark: SparkSession, d: str) -> DataFrame:
    """Orders delivered without an earlier pick-up, or both delivered and cancelled."""
    return sequence_violations(_events(spark, d))


def handover_orders(spark: SparkSession, d: str) -> DataFrame:
    """Orders handled by two or more couriers, with first and last courier."""
    return handovers(_events(spark, d))


def top_couriers_by_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """The ten couriers with the most delivered orders."""
    return top_couriers(_events(spark, d))


def courier_performance(spark: SparkSession, d: str) -> DataFrame:
    """Per-courier workload and outcomes."""
    return courier_outcomes(_events(spark, d))


def orphan_status_events(spark: SparkSession, d: str) -> DataFrame:
    """Status events whose order id no landed order carries."""
    prepare_session(spark)
    return orphan_events(
        landed.read_landed(spark, d, landed.STATUS), landed.read_landed(spark, d, landed.ORDERS)
    )
