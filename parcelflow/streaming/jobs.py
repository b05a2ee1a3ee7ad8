"""The streaming jobs.

Every job reads a message subscription (``message_id``, ``publish_time``,
``payload``), validates and decodes bodies with the same expressions as the
batch side, and writes through a checkpoint. Ingest and curation sinks use
``foreachBatch`` with writes keyed by batch id, so a replayed batch replaces
its own output instead of duplicating it. Event-time jobs bound their state
with a watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelflow import schemas
from parcelflow.functions.geo import valid_coordinates
from parcelflow.functions.messages import (
    BODY,
    BODY_TEXT,
    decode_gps_lenient,
    gps_fields,
    is_accepted,
    status_fields,
    with_body,
    with_reason,
)
from parcelflow.functions.status import canonical_event_status
from parcelflow.functions.times import parse_event_time, parse_iso_timestamp
from parcelflow.layout import Layout
from parcelflow.plans.curation import curated_orders_frame
from parcelflow.sinks.files import (
    CSV_WRITE_OPTIONS,
    count_while_writing,
    read_manifest,
    newest_stamp,
    record_manifest,
    stamp_after,
)
from parcelflow.sinks.versioned import VersionedTable
from parcelflow.sources import landed
from parcelflow.sources.files import read_csv_typed
from parcelflow.sources.streams import as_messages
from parcelflow.streaming.runner import ensure_folder, message_stream, open_groups, run_bounded

LATENESS = "7 hours"
REDELIVERY_WINDOW = "10 minutes"
FLUSH_SECONDS = 30
FILE_FLUSH_SECONDS = 10


# --- decoding -----------------------------------------------------------------------


def _decoded(messages: DataFrame, fields) -> DataFrame:
    # The fields come out of a generator (one element for an accepted body,
    # none otherwise). Filters on them cannot be pushed below a generator, so
    # each body is parsed once, in the projection that feeds it.
    bodies = with_body(messages).select("message_id", "publish_time", BODY_TEXT, BODY)
    one = F.array(fields(BODY))
    none = F.array_remove(one, one[0])
    return bodies.select(
        "message_id", "publish_time", F.inline(F.when(is_accepted(), one).otherwise(none))
    )


def decoded_gps(messages: DataFrame) -> DataFrame:
    """Accepted GPS messages as (message_id, publish_time, courier_id, lat, lon, ts)."""
    return _decoded(messages, gps_fields)


def decoded_status(messages: DataFrame) -> DataFrame:
    """Accepted status messages as (message_id, publish_time, order_id, courier_id, status, ts)."""
    return _decoded(messages, status_fields)


@dataclass(frozen=True)
class MessageKind:
    """What a subscription carries: name of its landed files, decoder and landed columns."""

    prefix: str
    decode: Callable[[DataFrame], DataFrame]
    schema: StructType


GPS = MessageKind("gps", decoded_gps, schemas.RAW_GPS)
STATUS = MessageKind("status", decoded_status, schemas.RAW_STATUS)


# --- ingest: stamped CSV micro-batches plus quarantine ------------------------------


class BatchLander:
    """``foreachBatch`` sink landing accepted rows as ``<prefix>_<stamp>`` header CSV.

    A batch id already recorded in the manifest reuses its path and stamp, so
    a replayed batch overwrites its own files. Empty batches write nothing.
    Rejected messages go to the quarantine folder under their batch id. A batch
    looks up only its own entry, however many there are.
    """

    def __init__(self, folder: str, quarantine: str, kind: MessageKind):
        self.folder, self.quarantine, self.kind = folder, quarantine, kind
        self.last_stamp: str | None = None

    def _stamp(self, spark: SparkSession, batch_id: int) -> str:
        if known := read_manifest(spark, self.folder, batch_id).first():
            return known["path"].rstrip("/").removeprefix(f"{self.folder}/{self.kind.prefix}_")
        if self.last_stamp is None:
            self.last_stamp = newest_stamp(spark, self.folder)
        self.last_stamp = stamp_after(self.last_stamp)
        return self.last_stamp

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = with_reason(batch).persist()
        try:
            rejected = batch.where(F.col("reason").isNotNull()).select(
                "message_id", "publish_time", "payload", "reason"
            )
            if not rejected.isEmpty():
                rejected.write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
            accepted = self.kind.decode(batch.where(F.col("reason").isNull()))
            accepted = accepted.select(*schemas.column_names(self.kind.schema))
            if accepted.isEmpty():
                return
            stamp = self._stamp(spark, batch_id)
            path = f"{self.folder}/{self.kind.prefix}_{stamp}"
            counted, obs = count_while_writing(accepted, f"landed_{self.kind.prefix}_{batch_id}_{stamp}")
            counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
            record_manifest(spark, self.folder, stamp, batch_id, path, int(obs.get.get("rows", 0) or 0))
        finally:
            batch.unpersist()


def landed_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All recorded micro-batches of a landing folder as one typed DataFrame."""
    paths = [r["path"] for r in read_manifest(spark, folder).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return read_csv_typed(spark, paths, schema, multi_line=True)


def land_messages(
    layout: Layout, messages: DataFrame, kind: MessageKind, seconds: float | None = None, flush_seconds: int = FLUSH_SECONDS
) -> str:
    """Land a subscription's messages and return the landing folder; a later call goes on with new ones.

    ``messages`` is a stream with the names of ``schemas.MESSAGE`` or a broker's
    own (see ``as_messages``). With ``seconds`` the job first runs that long,
    with a flush every ``flush_seconds``; it always ends by draining what is pending.
    """
    job = f"ingest_{kind.prefix}"
    lander = BatchLander(layout.landing(job), layout.quarantine(job), kind)

    def start(trigger):
        return (
            as_messages(messages)
            .writeStream.foreachBatch(lander)
            .option("checkpointLocation", layout.checkpoint(job))
            .trigger(**trigger)
            .start()
        )

    run_bounded(start, seconds, flush_seconds)
    return lander.folder


def _ingest(spark: SparkSession, tables_dir: str, table: str, kind: MessageKind, seconds: float | None) -> DataFrame:
    folder = land_messages(Layout.for_tables(spark, tables_dir), message_stream(spark, tables_dir, table), kind, seconds)
    return landed_batches(spark, folder, kind.schema)


def ingest_gps_messages(spark: SparkSession, tables_dir: str, seconds: float | None = None) -> DataFrame:
    """Land GPS messages as stamped CSV micro-batches; return everything landed."""
    return _ingest(spark, tables_dir, landed.GPS_MESSAGES, GPS, seconds)


def ingest_status_messages(spark: SparkSession, tables_dir: str, seconds: float | None = None) -> DataFrame:
    """Land status messages as stamped CSV micro-batches; return everything landed."""
    return _ingest(spark, tables_dir, landed.STATUS_MESSAGES, STATUS, seconds)


# --- GPS to CSV files (file sink, exactly once through its metadata log) -------------

GPS_FILE_SCHEMA = schemas._schema(
    *[(f.name, f.dataType) for f in schemas.RAW_GPS.fields], ("event_time", schemas.TimestampType())
)


def gps_rows(messages: DataFrame) -> DataFrame:
    """Every message as typed GPS columns; bodies that are not objects give NULLs."""
    body = decode_gps_lenient("payload")
    return messages.select(
        body["courier_id"].alias("courier_id"),
        body["lat"].alias("lat"),
        body["lon"].alias("lon"),
        body["ts"].alias("ts"),
        parse_iso_timestamp(body["ts"]).alias("event_time"),
    )


def stream_gps_to_files(spark: SparkSession, tables_dir: str, seconds: float | None = None) -> DataFrame:
    """Decode GPS messages into typed rows appended to CSV files; a later call goes on with new messages.

    With ``seconds`` the job first runs that long, with a flush every ten seconds, and then drains what is pending.
    """
    layout = Layout.for_tables(spark, tables_dir)
    folder, checkpoint = layout.landing("gps_files"), layout.checkpoint("gps_files")
    rows = gps_rows(message_stream(spark, tables_dir, landed.GPS_MESSAGES))

    def start(trigger):
        return (
            rows.writeStream.format("csv")
            .options(**CSV_WRITE_OPTIONS)
            .outputMode("append")
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    run_bounded(start, seconds, FILE_FLUSH_SECONDS)
    return read_csv_typed(spark, folder, GPS_FILE_SCHEMA, multi_line=True)


# --- curated status, appended per batch ----------------------------------------------


class StatusCurator:
    """``foreachBatch`` sink: quarantine rejects, keep events of known orders, append."""

    def __init__(self, table: str, quarantine: str, order_ids: DataFrame):
        self.table, self.quarantine, self.order_ids = table, quarantine, order_ids

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = with_reason(batch).persist()
        try:
            rejected = batch.where(F.col("reason").isNotNull())
            if not rejected.isEmpty():
                rejected.select("message_id", "publish_time", "payload", "reason").write.mode(
                    "overwrite"
                ).parquet(f"{self.quarantine}/batch_id={batch_id}")
            events = decoded_status(batch.where(F.col("reason").isNull()))
            known = events.join(self.order_ids, "order_id", "left_semi")
            curated = known.select(
                "order_id",
                "courier_id",
                canonical_event_status("status").alias("status"),
                parse_event_time("ts").alias("ts"),
            )
            curated.write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")
        finally:
            batch.unpersist()


def stream_curate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate status events continuously against the curated orders; a later call goes on with new messages."""
    layout, job = Layout.for_tables(spark, tables_dir), "curate_status"
    table = ensure_folder(spark, layout.curated("status_stream"))
    order_ids = curated_orders_frame(spark, tables_dir).select("order_id").distinct().checkpoint()
    curator = StatusCurator(table, layout.quarantine(job), order_ids)
    messages = message_stream(spark, tables_dir, landed.STATUS_MESSAGES)

    def start(trigger):
        return (
            messages.writeStream.foreachBatch(curator)
            .option("checkpointLocation", layout.checkpoint(job))
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    return spark.read.schema(schemas.CURATED_STATUS).parquet(table).drop("batch_id")


# --- redelivery dedupe ------------------------------------------------------------------


def deduped_messages(messages: DataFrame, source: str) -> DataFrame:
    return (
        messages.withColumn("source", F.lit(source))
        .withWatermark("publish_time", REDELIVERY_WINDOW)
        .dropDuplicatesWithinWatermark(["source", "message_id"])
    )


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both subscriptions with broker redeliveries dropped (one row per message id); a later call goes on."""
    layout = Layout.for_tables(spark, tables_dir)
    folder, checkpoint = layout.landing("deduped"), layout.checkpoint("deduped")
    gps = deduped_messages(message_stream(spark, tables_dir, landed.GPS_MESSAGES), "gps")
    status = deduped_messages(message_stream(spark, tables_dir, landed.STATUS_MESSAGES), "status")
    both = gps.unionByName(status).select("source", "message_id", "publish_time", "payload")

    def start(trigger):
        return (
            both.writeStream.format("parquet")
            .outputMode("append")
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    return spark.read.parquet(folder)


# --- event-time aggregations ----------------------------------------------------------


def timed_pings(messages: DataFrame) -> DataFrame:
    """Accepted GPS messages with courier and strict event time, one per message id."""
    pings = decoded_gps(messages).select("message_id", "courier_id", parse_event_time("ts").alias("event_time"))
    return (
        pings.where(F.col("courier_id").isNotNull() & F.col("event_time").isNotNull())
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["message_id"])
    )


def timed_statuses(messages: DataFrame) -> DataFrame:
    """Accepted status messages with canonical status and strict event time, one per message id."""
    events = decoded_status(messages).select(
        "message_id", canonical_event_status("status").alias("status"), parse_event_time("ts").alias("event_time")
    )
    return (
        events.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["message_id"])
    )


def run_with_open_groups(
    spark: SparkSession, tables_dir: str, name: str, closed: DataFrame, operator: str, read_open
) -> DataFrame:
    """Run an event-time query; return the groups it has closed so far, and those still open as they stand.

    Closed groups are final and appended to the job's folder once. Open ones
    stay in the query's state, where a later call goes on with them;
    ``read_open`` gives them the columns of ``closed``.
    """
    layout = Layout.for_tables(spark, tables_dir)
    folder, checkpoint = layout.landing(name), layout.checkpoint(name)

    def start(trigger):
        return (
            closed.writeStream.format("parquet")
            .outputMode("append")
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    done = spark.read.schema(closed.schema).parquet(folder)
    return done.unionByName(read_open(open_groups(spark, checkpoint, operator)))


def stream_ping_counts_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per courier in tumbling five-minute event-time windows; a later call goes on with new messages."""
    pings = timed_pings(message_stream(spark, tables_dir, landed.GPS_MESSAGES))
    counted = pings.groupBy(F.window("event_time", "5 minutes"), "courier_id").agg(F.count("*").alias("pings"))

    def columns(window, courier, pings):
        window = F.col(window)
        return [courier, window["start"].alias("window_start"), window["end"].alias("window_end"), F.col(pings).alias("pings")]

    return run_with_open_groups(
        spark, tables_dir, "ping_counts", counted.select(*columns("window", "courier_id", "pings")), "stateStoreSave",
        lambda groups: groups.select(*columns("key.window", "key.courier_id", "value.count")),
    )


SESSION_GAP = "1800001 milliseconds"


def stream_courier_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier sessions closed after thirty minutes without pings; a later call goes on with new messages.

    Event times are whole seconds, so a gap of 1800 s plus one millisecond
    keeps pings exactly 1800 s apart in one session.
    """
    pings = timed_pings(message_stream(spark, tables_dir, landed.GPS_MESSAGES))
    sessions = pings.groupBy(F.session_window("event_time", SESSION_GAP), "courier_id").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("pings")
    )

    def read_open(groups):
        start, end, pings = (F.col(f"value.{name}") for name in ("min", "max", "count"))
        return groups.select(
            "value.courier_id", start.alias("session_start"), end.alias("session_end"), pings.alias("pings")
        )

    columns = ["courier_id", "session_start", "session_end", "pings"]
    return run_with_open_groups(
        spark, tables_dir, "sessions", sessions.select(*columns), "sessionWindowStateStoreSave", read_open
    )


def stream_status_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status events per UTC hour and canonical status; a later call goes on with new messages."""
    events = timed_statuses(message_stream(spark, tables_dir, landed.STATUS_MESSAGES))
    counted = events.groupBy(F.window("event_time", "1 hour"), "status").agg(F.count("*").alias("events"))

    def columns(window, status, events):
        return [F.col(f"{window}.start").alias("hour_start"), status, F.col(events).alias("events")]

    return run_with_open_groups(
        spark, tables_dir, "status_hourly", counted.select(*columns("window", "status", "events")), "stateStoreSave",
        lambda groups: groups.select(*columns("key.window", "key.status", "value.count")),
    )


# --- latest position: keyed upserts -------------------------------------------------------


POSITION_SCHEMA = "courier_id string, event_time timestamp, lat double, lon double"


class PositionTable(VersionedTable):
    """``foreachBatch`` sink keeping a table of one current row per courier.

    Each batch is merged into the next version of the table: per courier the
    greatest (event_time, lat, lon) stays, so a late message never replaces a
    newer fix and a replayed batch changes nothing.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.unionByName(self.read(batch.sparkSession, POSITION_SCHEMA))
        best = rows.groupBy("courier_id").agg(F.max(F.struct("event_time", "lat", "lon")).alias("best"))
        self.replace(best.select("courier_id", "best.*"))


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each courier's latest valid position, maintained continuously; a later call goes on with new messages."""
    layout = Layout.for_tables(spark, tables_dir)
    pings = decoded_gps(message_stream(spark, tables_dir, landed.GPS_MESSAGES)).select(
        "courier_id", "lat", "lon", parse_event_time("ts").alias("event_time")
    ).where(F.col("courier_id").isNotNull() & F.col("event_time").isNotNull() & valid_coordinates("lat", "lon"))
    table = PositionTable(layout.state("latest_position"))

    def start(trigger):
        return (
            pings.writeStream.foreachBatch(table)
            .option("checkpointLocation", layout.checkpoint("latest_position"))
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    return table.read(spark, POSITION_SCHEMA)


# --- stream-stream join ----------------------------------------------------------------------

JOIN_SECONDS = 300


def _slot(time_col: str) -> Column:
    return F.floor(F.unix_micros(time_col) / F.lit(JOIN_SECONDS * 1_000_000))


def stream_gps_status_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping of the same courier within five minutes of a status event; a later call goes on.

    Both sides also meet on five-minute slots of time, so that a busy
    courier's rows are spread over tasks. A ping has one slot, an event its
    own and both neighbours, so each pair meets once.
    """
    layout = Layout.for_tables(spark, tables_dir)
    folder, checkpoint = layout.landing("gps_status_join"), layout.checkpoint("gps_status_join")
    status = (
        decoded_status(message_stream(spark, tables_dir, landed.STATUS_MESSAGES))
        .select(
            "message_id",
            "order_id",
            F.col("courier_id").alias("s_courier"),
            canonical_event_status("status").alias("status"),
            parse_event_time("ts").alias("status_ts"),
        )
        .where(F.col("s_courier").isNotNull() & F.col("status_ts").isNotNull())
        .withWatermark("status_ts", LATENESS)
        .dropDuplicatesWithinWatermark(["message_id"])
        .drop("message_id")
        .withColumn("s_slot", F.explode(F.sequence(_slot("status_ts") - 1, _slot("status_ts") + 1)))
    )
    pings = (
        decoded_gps(message_stream(spark, tables_dir, landed.GPS_MESSAGES))
        .select(
            "message_id",
            F.col("courier_id").alias("p_courier"),
            "lat",
            "lon",
            parse_event_time("ts").alias("ping_time"),
        )
        .where(F.col("p_courier").isNotNull() & F.col("ping_time").isNotNull() & valid_coordinates("lat", "lon"))
        .withWatermark("ping_time", LATENESS)
        .dropDuplicatesWithinWatermark(["message_id"])
        .drop("message_id")
        .withColumn("p_slot", _slot("ping_time"))
    )
    cond = (
        (F.col("s_courier") == F.col("p_courier"))
        & (F.col("s_slot") == F.col("p_slot"))
        & (F.col("ping_time") >= F.col("status_ts") - F.expr(f"INTERVAL {JOIN_SECONDS} SECONDS"))
        & (F.col("ping_time") <= F.col("status_ts") + F.expr(f"INTERVAL {JOIN_SECONDS} SECONDS"))
    )
    joined = status.join(pings, cond, "inner").select(
        "order_id", F.col("s_courier").alias("courier_id"), "status", "status_ts", "ping_time", "lat", "lon"
    )

    def start(trigger):
        return (
            joined.writeStream.format("parquet")
            .outputMode("append")
            .option("path", folder)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    run_bounded(start)
    return spark.read.schema(joined.schema).parquet(folder)
