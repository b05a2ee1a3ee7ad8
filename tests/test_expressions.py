"""Hand-worked cases for the curation rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from parcelflow.plans.curation import (
    curate_gps_events,
    curate_inventory,
    curate_orders,
    curate_status_events,
)

ORDERS = "order_id bigint, customer_id string, item_id bigint, quantity int, price double, status string, order_ts string, source_file string"


def _orders(spark):
    rows = [
        (1, "c", 1, 2, 10.50, " Complete ", "2025-03-01 10:00:00"),
        (2, "c", 1, 1, 5.00, "pending", "2025-03-01 10:00:00"),
        (2, "c", 1, 3, 5.00, "CANCELED", "2025-03-01 11:00:00"),
        (3, "c", 1, 1, 9.99, " Test ", "2025-03-01 10:00:00"),
        (4, "c", 1, 1, 9.99, None, "2025-03-01 10:00:00"),
        (5, "c", 1, 4, 1.005, "completed", "n/a"),
        (6, "c", 1, None, 2.00, "In Progress", "2025-03-01 10:00:00"),
        (7, "c", 1, 1, 100000000.00, "processing", "2025-03-01 10:00:00"),
        (8, "c", 1, 1, 1.00, "delivered", "2025-03-01 10:00:00"),
        (8, "c", 1, 1, 1.00, "test", "2025-03-01 11:00:00"),
    ]
    return spark.createDataFrame([r + ("orders_data_20250301_120000.csv",) for r in rows], ORDERS)


def test_curate_orders_cases(spark):
    out = {r["order_id"]: r for r in curate_orders(_orders(spark)).collect()}
    assert sorted(out) == [1, 2, 5, 6, 7]
    assert (out[1]["status"], out[1]["total_order_value"]) == ("delivered", Decimal("21.00"))
    assert (out[2]["status"], out[2]["total_order_value"]) == ("cancelled", Decimal("15.00"))
    assert (out[5]["status"], out[5]["total_order_value"], out[5]["order_ts"]) == ("unknown", Decimal("4.04"), None)
    assert (out[6]["status"], out[6]["total_order_value"]) == ("pending", None)
    assert (out[7]["status"], out[7]["total_order_value"]) == ("pending", None)


def test_order_time_forms(spark):
    values = [
        ("2026-03-02T01:12:34Z", dt.datetime(2026, 3, 2, 1, 12, 34)),
        (" 2026-03-02 00:42:22", dt.datetime(2026, 3, 2, 0, 42, 22)),
        ("2026-03-02 00:38:41.047000", dt.datetime(2026, 3, 2, 0, 38, 41, 47000)),
        ("02/03/2026 01:02", None),
        ("", None),
        ("n/a", None),
        ("2026-03-02", None),
    ]
    rows = [(i, "c", 1, 1, 1.0, "pending", v, "f_20250101_000000") for i, (v, _) in enumerate(values)]
    out = {r["order_id"]: r["order_ts"] for r in curate_orders(spark.createDataFrame(rows, ORDERS)).collect()}
    for i, (_, expected) in enumerate(values):
        assert out[i] == expected


def test_curate_inventory_cases(spark):
    raw = spark.createDataFrame(
        [
            (1, " fROZEN peas ", "x", "W1", 7, " 05-03-2025 09:07"),
            (2, "o'neil half-fat", "x", "W1", None, "31-02-2025 09:07"),
            (3, None, "x", "W1", 0, "5-3-2025 9:07"),
            (4, "MILK", "x", "W1", -1, "05-03-2025 09:07:33"),
        ],
        "item_id bigint, name string, category string, warehouse string, stock_level int, last_update string",
    )
    out = {r["item_id"]: r for r in curate_inventory(raw).collect()}
    assert tuple(out[1][c] for c in ("name", "stock_level", "stock_alert_flag", "last_update")) == (
        "Frozen Peas", 7, False, "2025-03-05T09:07:00")
    assert tuple(out[2][c] for c in ("name", "stock_level", "stock_alert_flag", "last_update")) == (
        "O'neil Half-fat", 0, True, None)
    assert tuple(out[3][c] for c in ("name", "stock_level", "stock_alert_flag", "last_update")) == (None, 0, True, None)
    assert tuple(out[4][c] for c in ("name", "stock_level", "stock_alert_flag", "last_update")) == ("Milk", -1, False, None)


STATUS = "order_id bigint, courier_id string, status string, ts string"


def test_curate_status_and_gps(spark):
    orders = curate_orders(_orders(spark))
    raw = spark.createDataFrame(
        [
            (1, "C100", "completed", "2025-03-01T10:30:00Z"),
            (1, "C100", "Pickup", "2025-03-01T10:05:00Z"),
            (2, "C101", "complete", "2025-03-01T16:35:00+0530"),
            (2, "C101", None, "2025-03-01T16:35:00+05:30"),
            (3, "C102", "shipped", "2025-03-01T10:05:00Z"),
            (99, "C102", "shipped", "2025-03-01T10:05:00Z"),
            (None, "C102", "shipped", "2025-03-01T10:05:00Z"),
        ],
        STATUS,
    )
    status = curate_status_events(raw, orders).collect()
    assert [(r["order_id"], r["status"]) for r in status] == [
        (1, "picked_up"), (1, "delivered"), (2, "unknown"), (2, "unknown")]
    assert status[2]["ts"] is None and status[3]["ts"] == dt.datetime(2025, 3, 1, 11, 5)

    gps = spark.createDataFrame(
        [
            ("C100", 12.9716, 77.5946, "2025-03-01T10:10:00Z"),
            ("C101", 90.0, -180.0, "n/a"),
            ("C102", 0.0, 0.0, "2025-03-01T10:10:00Z"),
            (None, 12.9, 77.5, "2025-03-01T10:10:00Z"),
            ("C100", 90.000001, 77.5, "2025-03-01T10:10:00Z"),
            ("C100", 12.9, None, "2025-03-01T10:10:00Z"),
            ("C100", float("nan"), 77.5, "2025-03-01T10:10:00Z"),
        ],
        "courier_id string, lat double, lon double, ts string",
    )
    out = curate_gps_events(gps, spark.createDataFrame(status)).collect()
    assert len(out) == 6
    assert out[0]["courier_id"] is None
    keys = [(r["courier_id"] is not None, r["courier_id"] or "", r["event_time"] is not None,
             r["event_time"] or dt.datetime.min) for r in out]
    assert keys == sorted(keys)
    assert sum(1 for r in out if r["courier_id"] == "C102" and r["status"] is None) == 1
