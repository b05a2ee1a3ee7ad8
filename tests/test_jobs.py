"""Job-level behaviour: dependency order and failure, incremental merges."""

import tempfile
from collections import Counter

import pytest
from parcelflow.plans import curation, snapshots

ORDERS = "order_id bigint, customer_id string, item_id bigint, quantity int, price double, status string, order_ts string, source_file string"
INVENTORY = "_id string, item_id bigint, name string, category string, warehouse string, stock_level int, last_update string, tags array<string>, source_file string"
STATUS = "order_id bigint, courier_id string, status string, ts string, source_file string"
GPS = "courier_id string, lat double, lon double, ts string, source_file string"


def _orders(spark):
    rows = [
        (1, "c1", 7, 1, 2.5, "pending", "2026-03-02 10:00:00", "orders_data_20260302_020000.csv"),
        (2, "c2", 7, 2, 3.0, "delivered", "2026-03-02 11:00:00", "orders_data_20260302_020000.csv"),
        (3, "c3", 8, 1, 1.0, "test", "2026-03-02 11:00:00", "orders_data_20260302_020000.csv"),
    ]
    return spark.createDataFrame(rows, ORDERS)


def _write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_curate_all_reports_counts(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _write(_orders(spark), folder, "raw_orders")
    _write(spark.createDataFrame([("a" * 24, 7, "milk", "dairy", "W1", 3, "02-03-2026 10:00", [], "inventory_data_20260302_030000.csv")], INVENTORY), folder, "raw_inventory")
    _write(spark.createDataFrame([(2, "C1", "picked_up", "2026-03-02T11:05:00Z", "status_20260302_110600.csv"),
                                  (3, "C1", "picked_up", "2026-03-02T11:05:00Z", "status_20260302_110600.csv")], STATUS), folder, "raw_status")
    _write(spark.createDataFrame([("C1", 47.5, 19.0, "2026-03-02T11:06:00Z", "gps_20260302_110630.csv"),
                                  ("C2", 47.5, 19.0, "2026-03-02T11:06:00Z", "gps_20260302_110630.csv")], GPS), folder, "raw_gps")
    report = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in curation.run_curate_all(spark, folder).collect()}
    assert report == {"orders": (3, 2), "inventory": (1, 1), "status": (2, 1), "gps": (2, 2)}


def test_incremental_status_merge_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _write(_orders(spark), folder, "raw_orders")
    first = [
        (1, "C1", "Pickup", "2026-03-02T10:05:00Z", "status_20260302_100600.csv"),
        (1, "C1", "Pickup", "2026-03-02T10:05:00Z", "status_20260302_100600.csv"),
        (2, "C2", "completed", "2026-03-02T11:30:00Z", "status_20260302_113030.csv"),
    ]
    later = [
        (1, "C1", "Pickup", "2026-03-02T10:05:00Z", "status_20260302_120000.csv"),
        (1, None, None, None, "status_20260302_120000.csv"),
        (9, "C9", "shipped", "2026-03-02T12:00:00Z", "status_20260302_120000.csv"),
    ]
    _write(spark.createDataFrame(first, STATUS), folder, "raw_status")
    snapshots.run_incremental_status_merge(spark, folder).collect()
    _write(spark.createDataFrame(first + later, STATUS), folder, "raw_status")
    stepwise = Counter(map(tuple, snapshots.run_incremental_status_merge(spark, folder).collect()))
    again = Counter(map(tuple, snapshots.run_incremental_status_merge(spark, folder).collect()))
    one_shot_folder = tempfile.mkdtemp(prefix="tables-")
    _write(_orders(spark), one_shot_folder, "raw_orders")
    _write(spark.createDataFrame(first + later, STATUS), one_shot_folder, "raw_status")
    one_shot = Counter(map(tuple, snapshots.run_incremental_status_merge(spark, one_shot_folder).collect()))
    assert stepwise == again == one_shot
    firsts = {(r[0], r[1], r[2]): r[6] for r in stepwise}
    assert firsts[(1, "C1", "Pickup")] == "status_20260302_100600.csv"
    assert sum(stepwise.values()) == 3
