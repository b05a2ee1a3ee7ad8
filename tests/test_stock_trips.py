"""Forecasts on held-out demand, trips with a hand-over, and compaction of newly landed files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from parcelflow.plans.compaction import compact, compaction_report, read_compacted
from parcelflow.plans.curation import curated_orders_frame
from parcelflow.plans.stock import WEEK_MICROS, forecast_demand, item_demand_forecast
from parcelflow.plans.trips import trips


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = item_demand_forecast(spark, folder).collect()
    orders = curated_orders_frame(spark, folder).where("status <> 'cancelled' AND item_id IS NOT NULL")
    last = orders.agg(F.max(F.unix_micros("order_ts"))).first()[0]
    age = last - F.unix_micros("order_ts")
    before = orders.where((age >= WEEK_MICROS) & (age < 2 * WEEK_MICROS)).groupBy("item_id").agg(F.sum("quantity"))
    repeated = {k: v or 0 for k, v in before.collect()}
    naive = sum(abs(r.last_week_units - repeated.get(r.item_id, 0)) for r in rows)
    error = sum(abs(r.last_week_units - r.tested_units) for r in rows)
    assert len(rows) >= 500 and error <= 0.95 * naive
    assert all(r.tested_units >= 0 and r.next_week_units >= 0 for r in rows)


def test_forecast_of_few_orders(spark):
    schema = "item_id bigint, order_ts timestamp, status string, quantity int"
    assert forecast_demand(spark.createDataFrame([], schema)).count() == 0
    moment = dt.datetime(2026, 3, 9, 12)
    rows = [(1, moment, "pending", 4), (2, moment, "pending", None), (3, moment, "cancelled", 1), (None, moment, "pending", 1)]
    found = forecast_demand(spark.createDataFrame(rows, schema)).collect()
    assert {(r.item_id, r.last_week_units, r.tested_units) for r in found} == {(1, 4, 0.0), (2, 0, 0.0)}
    assert {r.item_id: r.next_week_units > 0 for r in found} == {1: True, 2: False}


def test_forecast_of_an_item_ordered_in_bulk(spark):
    moment = dt.datetime(2026, 3, 9, 12)
    rows = [(1, moment, "pending", 500)] * 3 + [(2, moment, "pending", 5)] * 999 + [(2, moment, "pending", 10**6)]
    found = forecast_demand(spark.createDataFrame(rows, "item_id bigint, order_ts timestamp, status string, quantity int")).collect()
    units = {r.item_id: r.next_week_units for r in found}
    assert round(units[1] / units[2], 6) == 0.3


def test_a_trip_follows_the_order_to_its_second_courier(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute)
    events = [
        (1, "A", "picked_up", at(0)), (1, "B", "in_transit", at(10)), (1, "B", "delivered", at(20)),
        (2, None, "picked_up", at(0)), (2, "A", "delivered", at(5)), (3, "A", "picked_up", at(5)),
    ]
    pings = [("A", 0.0, 0.0, at(0)), ("A", 0.0, 0.0, at(0)), ("A", 0.0, 0.01, at(5)), ("A", 5.0, 5.0, at(10)),
             ("B", 9.0, 9.0, at(9)), ("B", 0.01, 0.01, at(12)), ("B", 0.0, 0.0, at(20))]
    found = trips(
        spark.createDataFrame(events, "order_id bigint, courier_id string, status string, ts timestamp"),
        spark.createDataFrame(pings, "courier_id string, lat double, lon double, event_time timestamp"),
    )
    rows = {r.order_id: (r.pings, r.distance_km and round(r.distance_km, 2), r.direct_km and round(r.direct_km, 2)) for r in found.collect()}
    assert rows == {1: (3, 2.22, 1.57), 2: (0, None, None)}


def test_compaction_rewrites_only_the_days_of_new_files(spark, tmp_path):
    schema = "courier_id string, lat double, lon double, ts string, source_file string"
    first = [("A", 1.0, float("nan"), "2026-03-02T10:00:00Z", "f1"), ("A", 1.0, float("nan"), "2026-03-02T10:00:00Z", "f2"),
             ("A", 1.0, None, "2026-03-03T10:00:00Z", "f2"), ("B", None, None, "n/a", "f2")]
    later = [("A", 1.0, None, "2026-03-03T10:00:00Z", "f3"), ("C", 1.0, 2.0, "2026-03-03T23:59:59Z", "f3")]
    base = str(tmp_path / "pings")
    compact(spark.createDataFrame(first, schema), base)
    landed = spark.createDataFrame(first + later, schema)
    index = compact(landed, base)
    assert {(str(r.event_date), r.run) for r in index.collect()} == {("2026-03-02", 1), ("2026-03-03", 2), ("None", 1)}
    folders = sorted(os.listdir(base))
    index = compact(landed, base)
    assert sorted(os.listdir(base)) == folders
    report = compaction_report(read_compacted(spark, base, landed.drop("source_file").schema), index)
    assert {(str(r.event_date), *r[1:]) for r in report.collect()} == {
        ("2026-03-02", 2, 2, 1), ("2026-03-03", 2, 3, 2), ("None", 1, 1, 1)
    }
