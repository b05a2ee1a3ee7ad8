"""Trips of delivered orders, from the pings that their couriers sent on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.geo import haversine_km
from parcelflow.operators.tracks import measured_hops
from parcelflow.plans.couriers import tracked_pings
from parcelflow.plans.curation import curated_status_frame
from parcelflow.session import prepare_session
from parcelflow.sources import landed


def courier_holds(events: DataFrame) -> DataFrame:
    """(order_id, first_pickup, first_delivered, courier_id, start, end): who carried a delivered order, and when.

    Whoever sent a pick-up or transit event holds the order until the next such
    event; of several at one time, the greatest courier_id does. Every
    delivery has at least one row, whose courier may be NULL.
    """
    order = Window.partitionBy("order_id")
    first = {s: F.min(F.when(F.col("status") == s, F.col("ts"))).over(order) for s in ("picked_up", "delivered")}
    timed = events.where(F.col("ts").isNotNull()).withColumns(
        {"first_pickup": first["picked_up"], "first_delivered": first["delivered"]}
    )
    moves = (
        timed.where(F.col("status").isin("picked_up", "in_transit") & (F.col("first_delivered") > F.col("first_pickup")))
        .groupBy("order_id", "first_pickup", "first_delivered", "ts")
        .agg(F.max("courier_id").alias("courier_id"))
    )
    following = F.lead("ts").over(order.orderBy("ts"))
    return moves.select(
        "order_id",
        "first_pickup",
        "first_delivered",
        "courier_id",
        F.greatest("ts", "first_pickup").alias("start"),
        F.least(following, "first_delivered").alias("end"),
    ).where(F.col("start") < F.col("end"))


def trips(events: DataFrame, pings: DataFrame) -> DataFrame:
    """One row per delivered order: pings on the way, distance ridden and direct distance.

    Holds and pings meet by courier and hour. Equal pings count once and
    impossible hops are left out; with fewer than two pings there is no distance.
    """
    hours = F.sequence(F.date_trunc("hour", "start"), F.date_trunc("hour", "end"), F.expr("INTERVAL 1 HOUR"))
    holds = courier_holds(events).withColumn("_hour", F.explode(hours)).alias("h")
    sent = pings.withColumn("_hour", F.date_trunc("hour", "event_time")).alias("p")
    met = (
        (F.col("h.courier_id") == F.col("p.courier_id"))
        & (F.col("h._hour") == F.col("p._hour"))
        & (F.col("event_time") >= F.col("start"))
        & (F.col("event_time") < F.col("end"))
    )
    on_trip = holds.join(sent, met, "left").select(
        "order_id", "first_pickup", "first_delivered", "event_time", "lat", "lon"
    )
    fix = F.struct("event_time", "lat", "lon")
    before = F.lag(fix).over(Window.partitionBy("order_id").orderBy("event_time", "lat", "lon"))
    located = F.col("event_time").isNotNull()
    # Hours without a ping sort first; equal pings follow each other.
    steps = on_trip.withColumn("_before", before).where(~located | F.col("_before").isNull() | (F.col("_before") != fix))
    steps = measured_hops(steps.withColumns({f"from_{c}": F.col("_before")[c] for c in ("event_time", "lat", "lon")}))
    found = steps.groupBy("order_id", "first_pickup", "first_delivered").agg(
        F.count("event_time").alias("pings"),
        F.sum(F.when(~F.col("impossible"), F.col("distance_km"))).alias("_ridden"),
        F.min(F.when(located, fix)).alias("_a"),
        F.max(F.when(located, fix)).alias("_b"),
    )
    tracked = F.col("pings") >= 2
    return found.select(
        "order_id",
        "first_pickup",
        "first_delivered",
        "pings",
        F.when(tracked, F.coalesce("_ridden", F.lit(0.0))).alias("distance_km"),
        F.when(tracked, haversine_km("_a.lat", "_a.lon", "_b.lat", "_b.lon")).alias("direct_km"),
    )


def delivery_trips(spark: SparkSession, d: str) -> DataFrame:
    """Every delivery's trip from pick-up to drop-off, by its couriers' trip trackers."""
    prepare_session(spark)
    return trips(curated_status_frame(spark, d), tracked_pings(landed.read_landed(spark, d, landed.TRIP_GPS)))
