"""A live table of where every order is: its current status, courier and last known position.

Status events and pings arrive late, repeated and in any order. What the table
keeps of them doesn't depend on that order: of an order's events the one that
counts most, of a courier's pings the newest. So a replayed batch changes
nothing, and any batching gives the same table.

Only a closed order needs more: the courier's last ping up to the closing event,
which may arrive after newer pings. Pings are therefore kept by day, and an
order that closes, or whose courier sends a late ping, is looked up among those
of its day and the day before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.geo import valid_coordinates
from parcelflow.functions.status import canonical_event_status
from parcelflow.functions.times import parse_event_time
from parcelflow.layout import Layout
from parcelflow.operators.asof import asof_join
from parcelflow.sinks.versioned import VersionedTable
from parcelflow.sources import landed
from parcelflow.streaming.jobs import decoded_gps, decoded_status
from parcelflow.streaming.runner import message_stream, run_bounded

# Of events at the same time, the later stage counts.
STAGES = ["picked_up", "in_transit", "cancelled", "delivered"]
CLOSING = ["cancelled", "delivered"]

POSITION = "struct<ping_time: timestamp, lat: double, lon: double>"
# ``moment`` is in microseconds, negative for closing events: the greatest event is the one that counts.
EVENT = "struct<closed: boolean, moment: bigint, stage: int, courier_id: string>"
ORDERS = f"order_id bigint, event {EVENT}, position {POSITION}"
COURIERS = f"courier_id string, first_ping timestamp, last {POSITION}"


def tracking_messages(status_messages: DataFrame, gps_messages: DataFrame) -> DataFrame:
    """Usable status events (with an order id) and pings (without) as rows of one stream."""
    status = canonical_event_status("status")
    events = decoded_status(status_messages).select(
        "order_id",
        "courier_id",
        parse_event_time("ts").alias("time"),
        (F.array_position(F.lit(STAGES), status) - 1).cast("int").alias("stage"),
        *[F.lit(None).cast("double").alias(name) for name in ("lat", "lon")],
    )
    pings = decoded_gps(gps_messages).where(F.col("courier_id").isNotNull() & valid_coordinates("lat", "lon")).select(
        F.lit(None).cast("bigint").alias("order_id"),
        "courier_id",
        parse_event_time("ts").alias("time"),
        F.lit(None).cast("int").alias("stage"),
        "lat",
        "lon",
    )
    usable = F.col("order_id").isNotNull() & (F.col("stage") >= 0)
    return events.where(usable).unionByName(pings).where(F.col("time").isNotNull())


def _event_time() -> Column:
    return F.timestamp_micros(F.when(F.col("event.closed"), -F.col("event.moment")).otherwise(F.col("event.moment")))


class OrderTracker:
    """``foreachBatch`` sink that brings the tracking table up to date with a batch."""

    def __init__(self, folder: str):
        self.orders, self.couriers = VersionedTable(f"{folder}/orders"), VersionedTable(f"{folder}/couriers")
        self.pings = f"{folder}/pings"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pings = batch.where(F.col("order_id").isNull()).select("courier_id", F.col("time").alias("ping_time"), "lat", "lon")
        self._keep_pings(pings, batch_id)
        seen = self._update_couriers(pings)
        orders = self._merge_events(batch.where(F.col("order_id").isNotNull())).join(seen, "courier_id", "left").persist()
        try:
            self._place(orders)
        finally:
            orders.unpersist()
            batch.unpersist()

    def _keep_pings(self, pings: DataFrame, batch_id: int) -> None:
        """Store a batch's pings by day; a replayed batch replaces its own."""
        dated = pings.distinct().withColumns({"day": F.to_date("ping_time"), "batch_id": F.lit(batch_id)})
        writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "batch_id").parquet(self.pings)

    def _update_couriers(self, pings: DataFrame) -> DataFrame:
        """Each courier's first and newest ping, and the time of those in this batch."""
        spark = pings.sparkSession
        newest = F.max(F.struct("ping_time", "lat", "lon"))
        in_batch = pings.groupBy("courier_id").agg(F.min("ping_time").alias("batch_first"), newest.alias("batch_last"))
        known = self.couriers.read(spark, COURIERS).join(in_batch, "courier_id", "full")
        seen = known.select(
            "courier_id",
            F.least("first_ping", "batch_first").alias("first_ping"),
            F.greatest("last", "batch_last").alias("last"),
        )
        return self.couriers.replace(seen).join(in_batch, "courier_id", "left")

    def _merge_events(self, events: DataFrame) -> DataFrame:
        """(order_id, courier_id, event, known, position): ``known`` is false for an event that this batch brought."""
        closed, micros = F.col("stage") >= STAGES.index(CLOSING[0]), F.unix_micros("time")
        moment = F.when(closed, -micros).otherwise(micros)
        event = F.struct(closed.alias("closed"), moment.alias("moment"), "stage", "courier_id").cast(EVENT)
        new = events.select("order_id", event.alias("event"), F.lit(False).alias("known"), F.lit(None).cast(POSITION).alias("position"))
        old = self.orders.read(events.sparkSession, ORDERS).withColumn("known", F.lit(True))
        best = new.unionByName(old).groupBy("order_id").agg(F.max(F.struct("event", "known", "position")).alias("best"))
        return best.select("order_id", F.col("best.event.courier_id").alias("courier_id"), "best.*")

    def _place(self, orders: DataFrame) -> None:
        """Write the orders with their positions."""
        end = _event_time()
        newest_counts = ~F.col("event.closed") | (F.col("last.ping_time") <= end)
        none_counts = F.col("last").isNull() | (F.col("first_ping") > end)
        late_ping = (F.col("batch_first") <= end) & (
            F.col("position").isNull() | (F.col("batch_last.ping_time") >= F.col("position.ping_time"))
        )
        placed = orders.withColumn("end", end).withColumn(
            "search",
            ~F.coalesce(newest_counts, F.lit(False)) & ~none_counts & (~F.col("known") | F.coalesce(late_ping, F.lit(False))),
        )
        position = F.when(F.coalesce(newest_counts, F.lit(False)), F.col("last")).when(~none_counts, F.col("position"))
        settled = placed.where(~F.col("search")).select("order_id", "event", position.alias("position"))
        found = self._last_pings(placed.where("search").select("order_id", "courier_id", "event", "end"))
        self.orders.replace(settled.unionByName(found))

    def _last_pings(self, closed: DataFrame) -> DataFrame:
        """Closed orders with their courier's last ping up to the closing event; each is known to have one."""
        spark, day = closed.sparkSession, F.to_date("end")
        days = [row[0] for row in closed.select(F.explode(F.array(day, day - 1)).alias("day")).distinct().collect()]
        if not days:
            return closed.select("order_id", "event", F.lit(None).cast(POSITION).alias("position"))
        pings = spark.read.schema("courier_id string, ping_time timestamp, lat double, lon double, day date, batch_id bigint").parquet(self.pings)

        def matched(orders: DataFrame, candidates: DataFrame) -> DataFrame:
            columns = ["ping_time", "lat", "lon"]
            found = asof_join(orders, candidates, "courier_id", "end", "ping_time", columns, [F.col("lat"), F.col("lon")])
            return found.withColumn("position", F.struct(*columns)).drop(*columns)

        near = matched(closed, pings.where(F.col("day").isin(days))).persist()
        # A ping found further back may not be the last one, as the days between were not read.
        is_last = F.coalesce(F.to_date("position.ping_time") >= day - 1, F.lit(False))
        far = near.where(~is_last).drop("position")
        if not far.isEmpty():
            far = matched(far, pings.where(F.col("day") < F.lit(max(days))))
            near = near.where(is_last).unionByName(far)
        return near.select("order_id", "event", "position")


def stream_order_tracking(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Every order's current status, courier and last known position; a later call goes on with new messages.

    An order's current event is its first closing one, else its newest. The
    position is the newest ping of that event's courier, for a closed order up
    to the closing event; without such a ping it is NULL. ``max_files`` limits
    the files of each subscription that a batch takes in.
    """
    layout = Layout.for_tables(spark, tables_dir)
    messages = tracking_messages(
        message_stream(spark, tables_dir, landed.STATUS_MESSAGES, max_files),
        message_stream(spark, tables_dir, landed.TRIP_GPS_MESSAGES, max_files),
    )
    tracker = OrderTracker(layout.state("order_tracking"))

    def start(trigger):
        return (
            messages.writeStream.foreachBatch(tracker)
            .option("checkpointLocation", layout.checkpoint("order_tracking"))
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    orders = tracker.orders.read(spark, ORDERS)
    return orders.select(
        "order_id",
        F.element_at(F.lit(STAGES), F.col("event.stage") + 1).alias("status"),
        "event.courier_id",
        _event_time().alias("status_ts"),
        "position.ping_time",
        "position.lat",
        "position.lon",
    ).withColumnRenamed("ping_time", "position_time")
