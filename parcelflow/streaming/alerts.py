"""Stateful stream jobs: stale-courier alerts and the late-event audit."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from parcelflow.functions.geo import valid_coordinates
from parcelflow.functions.status import canonical_event_status
from parcelflow.functions.times import parse_event_time
from parcelflow.layout import Layout
from parcelflow.operators.sequences import running_max_before
from parcelflow.sources import landed
from parcelflow.streaming.jobs import LATENESS, decoded_gps, decoded_status, run_with_open_groups
from parcelflow.streaming.runner import message_stream, run_bounded

# The state function runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STALE_AFTER = 15 * 60 * 1_000_000
END_OF_TIME = 1 << 62  # in microseconds, after every event
OPEN_STATUSES = ("picked_up", "in_transit")
CLOSED_STATUSES = ("delivered", "cancelled")

ALERT_SCHEMA = (
    "courier_id string, silent_since timestamp, alert_time timestamp, open_orders int, order_id bigint"
)
ALERT_STATE = "memory string"
STATUS_ORDER = (*OPEN_STATUSES, *CLOSED_STATUSES)


def courier_activity(gps_messages: DataFrame, status_messages: DataFrame) -> DataFrame:
    """Pings and status events of both subscriptions as (kind, courier_id, event_time, order_id, status)."""
    pings = decoded_gps(gps_messages).where(
        valid_coordinates("lat", "lon")
    ).select(
        F.lit("ping").alias("kind"),
        "courier_id",
        parse_event_time("ts").alias("event_time"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("string").alias("status"),
    )
    events = decoded_status(status_messages).select(
        F.lit("status").alias("kind"),
        "courier_id",
        parse_event_time("ts").alias("event_time"),
        "order_id",
        canonical_event_status("status").alias("status"),
    ).where(F.col("order_id").isNotNull() & F.col("status").isin(*STATUS_ORDER))
    both = pings.unionByName(events)
    return both.where(F.col("courier_id").isNotNull() & F.col("event_time").isNotNull())


class CourierWatch:
    """What is remembered of one courier: last ping, open orders, and events still to be judged.

    Times are microseconds. Events wait until the watermark has passed them
    and are then taken in time order, so alerts do not depend on how messages
    were batched. Of the pings of each quarter of an hour only the first and
    the last are kept; those between cannot border a silence.
    """

    def __init__(self, memory: str | None = None):
        known = json.loads(memory) if memory else {}
        self.last_ping = known.get("last_ping")
        self.alerted = known.get("alerted", False)
        self.open_orders = {int(order): at for order, at in known.get("open_orders", {}).items()}
        self.pings = {int(slot): times for slot, times in known.get("pings", {}).items()}
        self.events = {tuple(event) for event in known.get("events", [])}

    def memory(self) -> str:
        return json.dumps(vars(self) | {"events": sorted(self.events)})

    def add_pings(self, times) -> None:
        for slot, group in times.groupby(times // STALE_AFTER):
            first, last = self.pings.get(int(slot), (group.iloc[0], group.iloc[0]))
            self.pings[int(slot)] = [int(min(first, group.min())), int(max(last, group.max()))]

    def add_events(self, times, orders, statuses) -> None:
        self.events |= {
            (int(t), STATUS_ORDER.index(status), int(order)) for t, order, status in zip(times, orders, statuses)
        }

    def _deadline(self) -> int | None:
        """When the present silence becomes an alert, if a courier with open orders stays silent."""
        silent = self.last_ping is not None and not self.alerted and self.open_orders
        return self.last_ping + STALE_AFTER if silent else None

    def _alert(self, at: int) -> tuple:
        self.alerted = True
        newest = max(self.open_orders, key=lambda order: (self.open_orders[order], order))
        return self.last_ping, at, len(self.open_orders), newest

    def judge(self, until: int) -> list[tuple]:
        """Alerts (silent_since, alert_time, open_orders, order_id) up to the time ``until``."""
        ping_times = {t for times in self.pings.values() for t in times if t <= until}
        events = sorted(event for event in self.events if event[0] <= until)
        alerts = []
        for now in sorted(ping_times | {event[0] for event in events}):
            deadline = self._deadline()
            if deadline is not None and deadline < now:
                alerts.append(self._alert(deadline))
            if now in ping_times:
                self.last_ping, self.alerted = now, False
            while events and events[0][0] == now:
                _, status, order = events.pop(0)
                if STATUS_ORDER[status] in OPEN_STATUSES:
                    self.open_orders[order] = now
                else:
                    self.open_orders.pop(order, None)
            deadline = self._deadline()
            if deadline is not None and deadline <= now:
                alerts.append(self._alert(now))
        deadline = self._deadline()
        if deadline is not None and deadline < until:
            alerts.append(self._alert(deadline))
        self.events = {event for event in self.events if event[0] > until}
        waiting = {slot: [t for t in times if t > until] for slot, times in self.pings.items()}
        self.pings = {slot: [times[0], times[-1]] for slot, times in waiting.items() if times}
        return alerts

    def next_look(self) -> int | None:
        """The earliest time at which there is something to judge."""
        times = [t for t, _ in self.pings.values()] + [event[0] for event in self.events]
        deadline = self._deadline()
        return min(times + ([] if deadline is None else [deadline]), default=None)


def _watch_courier(key, batches, state):
    """State function: takes in new activity, then judges all that the watermark has passed."""
    if key[0] is None:
        return
    watch = CourierWatch(state.get[0] if state.exists else None)
    if not state.hasTimedOut:
        for rows in batches:
            times = rows["event_time"].astype("datetime64[us]").astype("int64")
            ping = rows["kind"] == "ping"
            watch.add_pings(times[ping])
            watch.add_events(times[~ping], rows["order_id"][~ping], rows["status"][~ping])
    watermark = state.getCurrentWatermarkMs()
    alerts = watch.judge(watermark * 1000)
    state.update((watch.memory(),))
    look = watch.next_look()
    if look is not None:
        state.setTimeoutTimestamp(max(look // 1000, watermark) + 1)
    if alerts:
        yield _alert_rows(key[0], alerts)


def _alert_rows(courier_id: str, alerts: list[tuple]) -> pd.DataFrame:
    since, at, open_orders, order_id = zip(*alerts)
    return pd.DataFrame(
        {
            "courier_id": courier_id,
            "silent_since": pd.to_datetime(since, unit="us"),
            "alert_time": pd.to_datetime(at, unit="us"),
            "open_orders": open_orders,
            "order_id": order_id,
        }
    )


def _judge_open(batches):
    """Alerts that remembered couriers would raise if nothing more came from them."""
    for couriers in batches:
        for courier_id, memory in zip(couriers["courier_id"], couriers["memory"]):
            if alerts := CourierWatch(memory).judge(END_OF_TIME):
                yield _alert_rows(courier_id, alerts)


def stream_stale_courier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each silence of over fifteen minutes between pings during which an order is open.

    The job appends alerts that are final, once pings that are ``LATENESS`` late
    can no longer end the silence. Those that would follow if no more messages
    came are returned too, but not stored; a later call goes on and judges them
    anew. An order picked up during a silence raises the alert at its pick-up.
    Couriers that never sent a ping raise none.
    """
    activity = courier_activity(
        message_stream(spark, tables_dir, landed.GPS_MESSAGES),
        message_stream(spark, tables_dir, landed.STATUS_MESSAGES),
    ).withWatermark("event_time", LATENESS)
    alerts = activity.groupBy("courier_id").applyInPandasWithState(
        _watch_courier, ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )

    def read_open(groups):
        return groups.select("key.courier_id", "value.groupState.memory").mapInPandas(_judge_open, ALERT_SCHEMA)

    return run_with_open_groups(
        spark, tables_dir, "stale_alerts", alerts, "applyInPandasWithState", read_open
    )


# --- late-event audit -------------------------------------------------------------------

WATERMARK_DELAY_SECONDS = 600
# A stream's messages are spread over tasks by the minute of their arrival.
AUDIT_BUCKET_SECONDS = 60
AUDIT_SCHEMA = "source string, hour_start timestamp, messages bigint, late_messages bigint"


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages of both subscriptions with their event time, in arrival order fields."""
    gps = decoded_gps(message_stream(spark, tables_dir, landed.GPS_MESSAGES)).select(
        F.lit("gps").alias("source"), "message_id", "publish_time", parse_event_time("ts").alias("event_time")
    )
    status = decoded_status(message_stream(spark, tables_dir, landed.STATUS_MESSAGES)).select(
        F.lit("status").alias("source"), "message_id", "publish_time", parse_event_time("ts").alias("event_time")
    )
    return gps.unionByName(status).where(F.col("event_time").isNotNull())


def mark_late(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
    """Flag messages whose event time is behind the watermark at their arrival.

    The watermark at a message is the greatest event time of its stream among
    earlier arrivals (earlier batches included, via ``carried``) minus ten
    minutes.
    """
    seen = running_max_before(
        batch,
        "source",
        ["publish_time", "message_id"],
        "publish_time",
        "event_time",
        "_seen",
        bucket_seconds=AUDIT_BUCKET_SECONDS,
    )
    if carried is not None:
        seen = seen.join(F.broadcast(carried), "source", "left").withColumn(
            "_seen", F.greatest("_seen", "_carried")
        )
    watermark = F.col("_seen") - F.expr(f"INTERVAL {WATERMARK_DELAY_SECONDS} SECONDS")
    return seen.withColumn("late", F.col("_seen").isNotNull() & (F.col("event_time") < watermark))


class LateAudit:
    """``foreachBatch`` sink writing per-batch counts and the carried maximum by batch id."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = None
        try:
            prior = spark.read.parquet(f"{self.folder}/carried").where(F.col("batch_id") < batch_id)
            last = prior.agg(F.max("batch_id")).collect()[0][0]
            if last is not None:
                carried = prior.where(F.col("batch_id") == last).select("source", "_carried")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER" not in str(exc):
                raise
        marked = mark_late(batch, carried).persist()
        try:
            counts = marked.groupBy("source", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
                F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("late"), F.lit(1))).alias("late_messages")
            )
            counts.write.mode("overwrite").parquet(f"{self.folder}/counts/batch_id={batch_id}")
            maxima = marked.groupBy("source").agg(F.max("event_time").alias("_m"))
            if carried is not None:
                maxima = maxima.join(carried, "source", "full").select(
                    "source", F.greatest("_m", "_carried").alias("_m")
                )
            maxima.select("source", F.col("_m").alias("_carried")).write.mode("overwrite").parquet(
                f"{self.folder}/carried/batch_id={batch_id}"
            )
        finally:
            marked.unpersist()


def stream_late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and event hour: messages, and those behind the ten-minute watermark on arrival; a later call goes on."""
    layout = Layout.for_tables(spark, tables_dir)
    folder = layout.landing("late_audit")
    audit = LateAudit(folder)
    stream = arrivals(spark, tables_dir)

    def start(trigger):
        return (
            stream.writeStream.foreachBatch(audit)
            .option("checkpointLocation", layout.checkpoint("late_audit"))
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    counts = spark.read.parquet(f"{folder}/counts")
    return counts.groupBy("source", "hour_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("late_messages").cast("bigint").alias("late_messages"),
    )
