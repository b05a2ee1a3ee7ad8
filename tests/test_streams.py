"""Streams over the message tables give the same rows as batch, and survive restarts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.geo import valid_coordinates
from parcelflow.functions.times import parse_event_time
from parcelflow.layout import Layout
from parcelflow.operators import tracks
from parcelflow.session import prepare_session
from parcelflow.sources import landed
from parcelflow.sources.streams import as_messages, read_event_stream
from parcelflow.streaming import jobs
from parcelflow.streaming.alerts import stream_stale_courier_alerts
from parcelflow.streaming.runner import message_stream


@pytest.fixture(scope="module")
def tables(spark, sf001):
    prepare_session(spark)
    return sf001


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _static(spark, tables, name):
    return landed.read_landed(spark, tables, name)


def test_ingest_gps_equals_batch_decode(spark, tables):
    got = jobs.ingest_gps_messages(spark, tables)
    want = jobs.decoded_gps(_static(spark, tables, landed.GPS_MESSAGES))
    cols = schemas.column_names(schemas.RAW_GPS)
    assert _bag(got, cols) == _bag(want, cols)


def test_ingest_status_equals_batch_decode(spark, tables):
    got = jobs.ingest_status_messages(spark, tables)
    want = jobs.decoded_status(_static(spark, tables, landed.STATUS_MESSAGES))
    cols = schemas.column_names(schemas.RAW_STATUS)
    assert _bag(got, cols) == _bag(want, cols)


def test_ingest_restart_adds_nothing(spark, tables, tmp_path):
    layout = Layout(tables, str(tmp_path))
    messages = message_stream(spark, tables, landed.GPS_MESSAGES)
    cols = schemas.column_names(schemas.RAW_GPS)
    runs = [_bag(jobs.landed_batches(spark, jobs.land_messages(layout, messages, jobs.GPS), schemas.RAW_GPS), cols) for _ in range(2)]
    assert runs[0] == runs[1] and sum(runs[0].values()) > 0
    assert spark.read.parquet(layout.quarantine("ingest_gps")).count() > 0


def test_a_brokers_column_names(spark, tables, tmp_path):
    """Both ingest jobs take frames with a broker's own columns."""
    for table, kind in ((landed.GPS_MESSAGES, jobs.GPS), (landed.STATUS_MESSAGES, jobs.STATUS)):
        rows = _static(spark, tables, table).select(
            F.col("message_id").cast("binary").alias("key"), F.col("payload").alias("value"), F.lit(0).alias("partition"),
            F.col("publish_time").alias("timestamp"),
        )
        rows.write.parquet(f"{tmp_path}/{kind.prefix}")
        stream = read_event_stream(spark, f"{tmp_path}/{kind.prefix}", schema=rows.schema)
        folder = jobs.land_messages(Layout("", str(tmp_path)), stream, kind)
        cols = schemas.column_names(kind.schema)
        assert _bag(jobs.landed_batches(spark, folder, kind.schema), cols) == _bag(kind.decode(_static(spark, tables, table)), cols)
    with pytest.raises(ValueError, match="publish_time"):
        as_messages(rows.drop("timestamp"))
    assert as_messages(rows.withColumnRenamed("timestamp", "at"), {"publish_time": "at"}).columns == ["message_id", "publish_time", "payload"]


def _timed_pings(spark, tables):
    pings = jobs.decoded_gps(_static(spark, tables, landed.GPS_MESSAGES)).dropDuplicates(["message_id"])
    return pings.select("courier_id", "lat", "lon", parse_event_time("ts").alias("event_time")).where(
        F.col("courier_id").isNotNull() & F.col("event_time").isNotNull()
    )


def test_ping_counts_equal_batch(spark, tables):
    got = jobs.stream_ping_counts_5min(spark, tables)
    want = _timed_pings(spark, tables).groupBy(F.window("event_time", "5 minutes"), "courier_id").count()
    want = want.select("courier_id", "window.start", "window.end", "count")
    assert _bag(got, ["courier_id", "window_start", "window_end", "pings"]) == _bag(want, want.columns)


def test_sessions_equal_batch(spark, tables):
    got = jobs.stream_courier_sessions(spark, tables)
    want = tracks.sessions(_timed_pings(spark, tables), 1800)
    cols = ["courier_id", "session_start", "session_end", "pings"]
    assert _bag(got, cols) == _bag(want, cols)


def test_latest_position_equals_batch(spark, tables):
    got = jobs.stream_latest_position(spark, tables)
    pings = _timed_pings(spark, tables).where(valid_coordinates("lat", "lon"))
    want = pings.groupBy("courier_id").agg(F.max(F.struct("event_time", "lat", "lon")).alias("b")).select(
        "courier_id", "b.event_time", "b.lat", "b.lon"
    )
    cols = ["courier_id", "event_time", "lat", "lon"]
    assert _bag(got, cols) == _bag(want, cols)


def test_dedupe_keeps_one_row_per_id(spark, tables):
    got = jobs.stream_dedupe_messages(spark, tables)
    counts = Counter((r["source"], r["message_id"]) for r in got.select("source", "message_id").collect())
    assert set(counts.values()) == {1}
    distinct = sum(
        _static(spark, tables, t).select("message_id").distinct().count()
        for t in (landed.GPS_MESSAGES, landed.STATUS_MESSAGES)
    )
    assert len(counts) == distinct


def test_status_counts_equal_batch(spark, tables):
    from parcelflow.functions.status import canonical_event_status

    got = jobs.stream_status_counts_hourly(spark, tables)
    ev = jobs.decoded_status(_static(spark, tables, landed.STATUS_MESSAGES)).dropDuplicates(["message_id"])
    ev = ev.select(canonical_event_status("status").alias("status"), parse_event_time("ts").alias("t")).where(
        F.col("t").isNotNull()
    )
    want = ev.groupBy(F.date_trunc("hour", "t").alias("h"), "status").count()
    assert _bag(got, ["hour_start", "status", "events"]) == _bag(want, ["h", "status", "count"])


def test_gps_files_equal_batch(spark, tables):
    got = jobs.stream_gps_to_files(spark, tables)
    want = jobs.gps_rows(_static(spark, tables, landed.GPS_MESSAGES))
    cols = ["courier_id", "lat", "lon", "ts", "event_time"]

    def norm(bag):
        return Counter({tuple("nan" if isinstance(v, float) and v != v else v for v in k): c for k, c in bag.items()})

    assert norm(_bag(got, cols)) == norm(_bag(want, cols))


def test_curated_status_stream_equals_batch(spark, tables):
    from parcelflow.functions.status import canonical_event_status
    from parcelflow.plans.curation import curated_orders_frame

    got = jobs.stream_curate_status(spark, tables)
    events = jobs.decoded_status(_static(spark, tables, landed.STATUS_MESSAGES))
    known = events.join(curated_orders_frame(spark, tables).select("order_id"), "order_id", "left_semi")
    want = known.select(
        "order_id", "courier_id", canonical_event_status("status").alias("status"), parse_event_time("ts").alias("ts")
    )
    cols = ["order_id", "courier_id", "status", "ts"]
    assert _bag(got, cols) == _bag(want, cols)


def test_stream_join_equals_batch(spark, data_root):
    from parcelflow.functions.status import canonical_event_status

    tables = os.path.join(data_root, "sf0.1")
    got = jobs.stream_gps_status_join(spark, tables)
    status = jobs.decoded_status(_static(spark, tables, landed.STATUS_MESSAGES)).dropDuplicates(["message_id"])
    status = status.select(
        "order_id", F.col("courier_id").alias("c"), canonical_event_status("status").alias("status"),
        parse_event_time("ts").alias("status_ts"),
    ).where(F.col("c").isNotNull() & F.col("status_ts").isNotNull())
    pings = _timed_pings(spark, tables).where(valid_coordinates("lat", "lon"))
    want = status.join(
        pings, (F.col("c") == F.col("courier_id"))
        & (F.abs(F.unix_seconds("event_time") - F.unix_seconds("status_ts")) <= 300)
    ).select("order_id", "courier_id", "status", "status_ts", F.col("event_time").alias("ping_time"), "lat", "lon")
    cols = ["order_id", "courier_id", "status", "status_ts", "ping_time", "lat", "lon"]
    assert _bag(got, cols) == _bag(want, cols)
    assert sum(_bag(got, cols).values()) > 0


def test_streams_go_on_after_a_stop_over_a_folder_of_parts(spark, tmp_path, sf001):
    """Half of a table in several files, a run, the rest, a second run: nothing is lost or repeated."""
    rows = spark.read.parquet(f"{sf001}/gps_messages.parquet")
    halves = rows.randomSplit([0.5, 0.5], seed=3)
    table = f"{tmp_path}/gps_messages.parquet"
    for half in halves:
        half.repartition(3).write.mode("append").parquet(table)
        landed = {
            job: job(spark, str(tmp_path))
            for job in (jobs.ingest_gps_messages, jobs.stream_gps_to_files, jobs.stream_latest_position)
        }
    whole = {job: job(spark, sf001) for job in landed}
    for job, got in landed.items():
        assert got.count() == whole[job].count() > 0
        assert got.exceptAll(whole[job]).isEmpty()
    assert landed[jobs.stream_gps_to_files].count() == rows.count()


def test_event_time_streams_go_on_after_a_stop(spark, tmp_path, sf001):
    """Messages up to some time, a run, the later ones, a second run: the same as one run, open groups included."""
    names = [landed.GPS_MESSAGES, landed.STATUS_MESSAGES]
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in names}
    middle = tables[names[0]].agg(F.percentile_approx(F.unix_micros("publish_time"), 0.5)).first()[0]
    counted = (jobs.stream_ping_counts_5min, jobs.stream_courier_sessions, jobs.stream_status_counts_hourly, stream_stale_courier_alerts)
    first = {}
    for early in (True, False):
        for name, rows in tables.items():
            rows.where((F.unix_micros("publish_time") <= middle) == early).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        for job in counted:
            got = job(spark, str(tmp_path))
            if early:
                first[job] = got.count()
            else:
                assert 0 < first[job] < got.count()
                assert _bag(got, got.columns) == _bag(job(spark, sf001), got.columns)
