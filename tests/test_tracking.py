"""The live order table against a plain pass over all messages, however they are batched."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from parcelflow.session import prepare_session
from parcelflow.streaming.tracking import CLOSING, STAGES, stream_order_tracking, tracking_messages

TABLES = ("status_messages", "trip_gps_messages")
COLUMNS = ["order_id", "status", "courier_id", "status_ts", "position_time", "lat", "lon"]


def plain_tracking(spark, tables):
    status, pings = (spark.read.parquet(f"{tables}/{name}.parquet") for name in TABLES)
    rows = tracking_messages(status, pings).collect()
    tracks, orders = {}, {}
    for row in rows:
        if row["order_id"] is None:
            tracks.setdefault(row["courier_id"], []).append((row["time"], row["lat"], row["lon"]))
        else:
            orders.setdefault(row["order_id"], []).append((row["time"], row["stage"], row["courier_id"] or ""))
    found = set()
    for order_id, events in orders.items():
        closing = [event for event in events if STAGES[event[1]] in CLOSING]
        first = min((event[0] for event in closing), default=None)
        time, stage, courier = max(event for event in closing if event[0] == first) if closing else max(events)
        track = [ping for ping in tracks.get(courier, []) if not closing or ping[0] <= time]
        found.add((order_id, STAGES[stage], courier or None, time, *max(track, default=(None, None, None))))
    return found


def rows_of(df):
    found = [tuple(row) for row in df.select(*COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run(spark, data_root, scale):
    prepare_session(spark)
    tables = os.path.join(data_root, scale)
    expected = plain_tracking(spark, tables)
    assert any(row[4] for row in expected)
    assert rows_of(stream_order_tracking(spark, tables)) == expected


def test_many_batches_a_stop_and_messages_in_any_order(spark, data_root, tmp_path):
    prepare_session(spark)
    source = os.path.join(data_root, "sf0.001")
    # The newest messages first, so that nearly all others come late.
    for part, newest in enumerate((True, False)):
        for name in TABLES:
            rows = spark.read.parquet(f"{source}/{name}.parquet")
            middle = rows.agg(F.percentile_approx(F.unix_micros("publish_time"), 0.5)).first()[0]
            half = rows.where((F.unix_micros("publish_time") > middle) == newest)
            half.repartition(2).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        got = stream_order_tracking(spark, str(tmp_path), max_files=1)
    assert rows_of(got) == plain_tracking(spark, source)
    # Messages that come again change nothing.
    for name in TABLES:
        shutil.copy(f"{source}/{name}.parquet", f"{tmp_path}/{name}.parquet/again.parquet")
    assert rows_of(stream_order_tracking(spark, str(tmp_path))) == plain_tracking(spark, source)
