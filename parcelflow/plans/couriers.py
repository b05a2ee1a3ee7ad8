"""Courier and GPS reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.geo import grid_cell, valid_coordinates
from parcelflow.functions.times import parse_event_time
from parcelflow.operators import tracks
from parcelflow.operators.asof import asof_join
from parcelflow.operators.graph import connected_components
from parcelflow.operators.sketches import heavy_hitters, stratified_sample
from parcelflow.plans.curation import curated_status_frame
from parcelflow.session import prepare_session
from parcelflow.sources import landed

SESSION_GAP_SECONDS = 1800
PING_GAP_SECONDS = 600
DELIVERY_FIX_SECONDS = 600
TRACKING_WINDOW_SECONDS = 1800

# Canonical event statuses in ascending text order; used to prefer the
# alphabetically first status when two events share a time and order.
_STATUS_TEXT_ORDER = ["cancelled", "delivered", "in_transit", "picked_up", "unknown"]


def located_pings(raw_gps: DataFrame) -> DataFrame:
    """Rows with valid coordinates; ``event_time`` strict or NULL; courier may be NULL."""
    return raw_gps.where(valid_coordinates("lat", "lon")).select(
        "courier_id", "lat", "lon", parse_event_time("ts").alias("event_time")
    )


def tracked_pings(raw_gps: DataFrame) -> DataFrame:
    """Valid coordinates, strict time and a courier: the pings tracks are built from."""
    return located_pings(raw_gps).where(
        F.col("courier_id").isNotNull() & F.col("event_time").isNotNull()
    )


def _gps(spark: SparkSession, d: str) -> DataFrame:
    prepare_session(spark)
    return landed.read_landed(spark, d, landed.GPS)


# --- pure reports -------------------------------------------------------------


def latest_positions(pings: DataFrame) -> DataFrame:
    best = F.max(F.struct("event_time", "lat", "lon"))
    return (
        pings.groupBy("courier_id")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("valid_pings"))
        .select("courier_id", "_b.event_time", "_b.lat", "_b.lon", "valid_pings")
    )


def minute_positions(pings: DataFrame) -> DataFrame:
    minute = F.date_trunc("minute", "event_time").alias("minute_start")
    return (
        pings.groupBy("courier_id", minute)
        .agg(F.max(F.struct("event_time", "lat", "lon")).alias("_b"), F.count(F.lit(1)).alias("pings"))
        .select("courier_id", "minute_start", "_b.lat", "_b.lon", "pings")
    )


def distance_per_day(pings: DataFrame) -> DataFrame:
    distinct = tracks.distinct_pings(pings)
    per_day = distinct.groupBy("courier_id", F.to_date("event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("pings")
    )
    kept = tracks.hops(pings).where(~F.col("impossible"))
    travelled = kept.groupBy("courier_id", F.to_date("from_event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("hops"), F.sum("distance_km").alias("distance_km")
    )
    return per_day.join(travelled, ["courier_id", "activity_date"], "left").select(
        "courier_id",
        "activity_date",
        "pings",
        F.coalesce("hops", F.lit(0)).cast("bigint").alias("hops"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
    )


def impossible_hops(pings: DataFrame) -> DataFrame:
    return tracks.hops(pings).where(F.col("impossible")).select(
        "courier_id",
        F.col("from_event_time").alias("from_time"),
        F.col("event_time").alias("to_time"),
        "from_lat",
        "from_lon",
        F.col("lat").alias("to_lat"),
        F.col("lon").alias("to_lon"),
        "distance_km",
        "speed_kmh",
    )


def cell_hours(pings: DataFrame) -> DataFrame:
    return pings.groupBy(
        grid_cell("lat").alias("lat_cell"),
        grid_cell("lon").alias("lon_cell"),
        F.date_trunc("hour", "event_time").alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("pings"), F.countDistinct("courier_id").alias("couriers"))


def daily_activity(pings: DataFrame, events: DataFrame) -> DataFrame:
    ping_days = pings.groupBy("courier_id", F.to_date("event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("pings")
    )
    event_days = (
        events.where(F.col("courier_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("courier_id", F.to_date("ts").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("status_events"),
            F.count(F.when(F.col("status") == "delivered", F.lit(1))).alias("deliveries"),
        )
    )
    joined = ping_days.join(event_days, ["courier_id", "activity_date"], "full")
    return joined.select(
        "courier_id",
        "activity_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pings", "status_events", "deliveries")],
    )


def _status_text_rank(c: str) -> F.Column:
    expr = None
    for i, s in enumerate(_STATUS_TEXT_ORDER):
        expr = F.when(F.col(c) == s, F.lit(i)) if expr is None else expr.when(F.col(c) == s, F.lit(i))
    return expr.otherwise(F.lit(len(_STATUS_TEXT_ORDER)))


def status_at_ping(pings: DataFrame, events: DataFrame) -> DataFrame:
    """Each ping with its courier's latest timed status at or before the ping."""
    right = events.where(F.col("ts").isNotNull()).select(
        "courier_id", "order_id", "status", F.col("ts").alias("status_ts")
    )
    return asof_join(
        pings.select("courier_id", "lat", "lon", "event_time"),
        right,
        "courier_id",
        "event_time",
        "status_ts",
        ["order_id", "status", "status_ts"],
        right_tiebreak=[F.col("order_id"), -_status_text_rank("status")],
    )


def locate_deliveries(pings: DataFrame, events: DataFrame) -> DataFrame:
    deliveries = events.where(
        (F.col("status") == "delivered") & F.col("ts").isNotNull() & F.col("courier_id").isNotNull()
    ).select("order_id", "courier_id", F.col("ts").alias("delivered_at"))
    right = pings.select("courier_id", F.col("event_time").alias("fix_time"), "lat", "lon")
    matched = asof_join(
        deliveries,
        right,
        "courier_id",
        "delivered_at",
        "fix_time",
        ["fix_time", "lat", "lon"],
        right_tiebreak=[F.col("lat"), F.col("lon")],
    )
    age = (F.unix_micros("delivered_at") - F.unix_micros("fix_time")) / F.lit(1_000_000)
    fresh = F.col("fix_time").isNotNull() & (age <= DELIVERY_FIX_SECONDS)
    return matched.select(
        "order_id",
        "courier_id",
        "delivered_at",
        F.when(fresh, F.col("lat")).alias("lat"),
        F.when(fresh, F.col("lon")).alias("lon"),
        F.when(fresh, age.cast("bigint")).alias("fix_age_seconds"),
    )


def delivery_cells(locations: DataFrame) -> DataFrame:
    located = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(grid_cell("lat").alias("lat_cell"), grid_cell("lon").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("courier_id").alias("couriers")
    )


def untracked_open_orders(pings: DataFrame, events: DataFrame) -> DataFrame:
    from parcelflow.functions.status import event_stage_rank

    timed = events.where(F.col("ts").isNotNull())
    last = timed.groupBy("order_id").agg(
        F.max_by(
            F.struct("status", "courier_id", "ts"),
            F.struct("ts", event_stage_rank("status").alias("stage"), "courier_id"),
        ).alias("_l")
    )
    open_orders = last.select(
        "order_id",
        F.col("_l.courier_id").alias("courier_id"),
        F.col("_l.status").alias("last_status"),
        F.col("_l.ts").alias("last_ts"),
    ).where(F.col("last_status").isin("picked_up", "in_transit") & F.col("courier_id").isNotNull())
    right = pings.select("courier_id", F.col("event_time").alias("next_ping"))
    nxt = asof_join(
        open_orders, right, "courier_id", "last_ts", "next_ping", ["next_ping"], direction="forward"
    )
    wait = (F.unix_micros("next_ping") - F.unix_micros("last_ts")) / F.lit(1_000_000)
    return nxt.where(F.col("next_ping").isNull() | (wait > TRACKING_WINDOW_SECONDS)).select(
        "order_id", "courier_id", "last_status", "last_ts"
    )


def hourly_couriers(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return pings.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.approx_count_distinct("courier_id", rsd).cast("bigint").alias("est_couriers"),
        F.count(F.lit(1)).alias("pings"),
    )


def handover_groups(events: DataFrame) -> DataFrame:
    """Couriers linked through shared orders, grouped into connected components."""
    withc = events.where(F.col("courier_id").isNotNull()).select("order_id", "courier_id").distinct()
    hub = withc.groupBy("order_id").agg(F.min("courier_id").alias("_hub"))
    edges = withc.join(hub, "order_id").select(F.col("courier_id").alias("src"), F.col("_hub").alias("dst"))
    linked = connected_components(edges)
    # Couriers who never share an order are groups of their own.
    labels = withc.select(F.col("courier_id").alias("node")).distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("courier_id"), F.col("component").alias("group_id"), "group_size"
    )


# --- queries -------------------------------------------------------------------


def courier_latest_position(spark: SparkSession, d: str) -> DataFrame:
    """Latest valid position and valid ping count of every courier."""
    return latest_positions(tracked_pings(_gps(spark, d)))


def courier_minute_positions(spark: SparkSession, d: str) -> DataFrame:
    """Each courier's last valid fix per minute."""
    return minute_positions(tracked_pings(_gps(spark, d)))


def courier_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Working sessions split by more than thirty minutes without a ping."""
    return tracks.sessions(tracked_pings(_gps(spark, d)), SESSION_GAP_SECONDS).select(
        "courier_id", "session_start", "session_end", "pings"
    )


def ping_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Silences of more than ten minutes between valid pings."""
    return tracks.gaps(tracked_pings(_gps(spark, d)), PING_GAP_SECONDS)


def courier_distance_per_day(spark: SparkSession, d: str) -> DataFrame:
    """Distance travelled per courier and day, impossible jumps left out."""
    return distance_per_day(tracked_pings(_gps(spark, d)))


def speed_outlier_hops(spark: SparkSession, d: str) -> DataFrame:
    """Consecutive ping pairs implying an impossible speed."""
    return impossible_hops(tracked_pings(_gps(spark, d)))


def courier_stops(spark: SparkSession, d: str) -> DataFrame:
    """Places where a courier stayed within fifty metres for five minutes or more."""
    return tracks.stops(tracked_pings(_gps(spark, d)))


def pings_per_cell_hour(spark: SparkSession, d: str) -> DataFrame:
    """Pings and couriers per 0.01-degree cell and hour."""
    pings = located_pings(_gps(spark, d)).where(F.col("event_time").isNotNull())
    return cell_hours(pings)


def courier_daily_activity(spark: SparkSession, d: str) -> DataFrame:
    """Per courier and day: pings, status events and deliveries."""
    return daily_activity(tracked_pings(_gps(spark, d)), curated_status_frame(spark, d))


def asof_courier_status(spark: SparkSession, d: str) -> DataFrame:
    """Every valid ping with its courier's latest status at or before it."""
    return status_at_ping(located_pings(_gps(spark, d)), curated_status_frame(spark, d))


def delivery_locations_frame(spark: SparkSession, d: str) -> DataFrame:
    return locate_deliveries(tracked_pings(_gps(spark, d)), curated_status_frame(spark, d))


def delivery_locations(spark: SparkSession, d: str) -> DataFrame:
    """Each delivery located by the courier's last fix in the ten minutes before it."""
    return delivery_locations_frame(spark, d)


def delivery_grid_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Located deliveries per 0.01-degree cell."""
    return delivery_cells(delivery_locations_frame(spark, d))


def open_orders_without_tracking(spark: SparkSession, d: str) -> DataFrame:
    """Open orders whose courier sent no ping within thirty minutes of the last event."""
    return untracked_open_orders(tracked_pings(_gps(spark, d)), curated_status_frame(spark, d))


def approx_distinct_couriers_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct active couriers per hour."""
    return hourly_couriers(tracked_pings(_gps(spark, d)))


def approx_heavy_hitter_couriers(spark: SparkSession, d: str) -> DataFrame:
    """Courier ids sending at least one percent of valid pings."""
    pings = located_pings(_gps(spark, d)).where(F.col("courier_id").isNotNull())
    return heavy_hitters(pings, "courier_id", 0.01).select(
        "courier_id", F.col("est_count").alias("est_pings"), "est_share"
    )


def stratified_ping_sample(spark: SparkSession, d: str) -> DataFrame:
    """One percent of each courier's valid pings, at least one each."""
    pings = located_pings(_gps(spark, d)).where(F.col("courier_id").isNotNull())
    return stratified_sample(pings, "courier_id", 0.01)


def courier_handover_groups(spark: SparkSession, d: str) -> DataFrame:
    """Groups of couriers connected through shared orders."""
    return handover_groups(curated_status_frame(spark, d))


SIMPLIFY_TOLERANCE_M = 10.0


def track_simplification(spark: SparkSession, d: str) -> DataFrame:
    """Each session's track reduced to the points needed to stay within ten metres."""
    return tracks.simplify_tracks(tracked_pings(_gps(spark, d)), SESSION_GAP_SECONDS, SIMPLIFY_TOLERANCE_M)
