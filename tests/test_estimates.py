"""Approximate and derived outputs checked against exact or brute-force versions on real tables."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import couriers, orders
from parcelflow.session import prepare_session
from parcelflow.sources import landed
from parcelflow.streaming.jobs import decoded_gps


@pytest.fixture(scope="module")
def tables(spark, sf001):
    prepare_session(spark)
    return sf001


def _python_reason(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return "invalid_json"
    return None if isinstance(value, dict) else "not_object"


def test_distinct_courier_estimates(spark, tables):
    est = {r["hour_start"]: r for r in couriers.approx_distinct_couriers_hourly(spark, tables).collect()}
    pings = couriers.tracked_pings(landed.read_landed(spark, tables, landed.GPS))
    exact = {
        r["h"]: (r["n"], r["c"])
        for r in pings.groupBy(F.date_trunc("hour", "event_time").alias("h"))
        .agg(F.countDistinct("courier_id").alias("n"), F.count(F.lit(1)).alias("c"))
        .collect()
    }
    assert set(est) == set(exact)
    close = 0
    for h, (n, c) in exact.items():
        e = est[h]["est_couriers"]
        assert est[h]["pings"] == c
        assert abs(e - n) <= 0.15 * n and (n != 1 or e == 1)
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_heavy_hitters_against_exact_shares(spark, tables):
    got = {r["courier_id"]: r for r in couriers.approx_heavy_hitter_couriers(spark, tables).collect()}
    pings = couriers.located_pings(landed.read_landed(spark, tables, landed.GPS)).where(
        F.col("courier_id").isNotNull()
    )
    counts = {r["courier_id"]: r["count"] for r in pings.groupBy("courier_id").count().collect()}
    n = sum(counts.values())
    for courier, c in counts.items():
        if c / n >= 0.01:
            assert courier in got
            assert abs(got[courier]["est_pings"] - c) <= 0.001 * n
        if c / n < 0.009:
            assert courier not in got


def test_quantile_ranks_within_tolerance(spark, tables):
    life = orders.lifecycle_frame(spark, tables).where(F.col("delivery_minutes").isNotNull())
    values = defaultdict(list)
    for r in life.select(F.to_date("first_pickup").alias("d"), "delivery_minutes").collect():
        values[r["d"]].append(r["delivery_minutes"])
    for r in orders.approx_delivery_time_quantiles(spark, tables).collect():
        xs = sorted(values[r["pickup_date"]])
        assert r["orders"] == len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert any(abs(k / len(xs) - q) <= 0.01 for k in ranks) or (
                ranks and min(abs(k / len(xs) - q) for k in ranks) <= 1.0 / len(xs)
            )


def test_stratified_sample_quota_on_real_pings(spark, tables):
    sample = couriers.stratified_ping_sample(spark, tables)
    pings = couriers.located_pings(landed.read_landed(spark, tables, landed.GPS)).where(
        F.col("courier_id").isNotNull()
    )
    n = Counter(r["courier_id"] for r in pings.select("courier_id").collect())
    k = Counter(r["courier_id"] for r in sample.select("courier_id").collect())
    for courier, total in n.items():
        assert k[courier] >= 1
        assert abs(k[courier] - 0.01 * total) <= 3 * (0.01 * total) ** 0.5 + 1
    population = Counter(map(tuple, pings.collect()))
    assert not (Counter(map(tuple, sample.collect())) - population)


def test_distinct_customer_estimates(spark, tables):
    from parcelflow.plans.curation import curated_orders_frame

    est = {r["order_date"]: r for r in orders.approx_distinct_customers_daily(spark, tables).collect()}
    cur = curated_orders_frame(spark, tables).where(F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull())
    exact = {
        r["d"]: (r["n"], r["c"])
        for r in cur.groupBy(F.to_date("order_ts").alias("d"))
        .agg(F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("c"))
        .collect()
    }
    assert set(est) == set(exact)
    close = 0
    for d, (n, c) in exact.items():
        e = est[d]["est_customers"]
        assert est[d]["orders"] == c
        assert abs(e - n) <= 0.06 * n and (n != 1 or e == 1)
        close += abs(e - n) <= 0.02 * n
    assert close >= 0.95 * len(exact)


def test_stops_match_python_scan_on_real_pings(spark, tables):
    import math

    got = Counter(map(tuple, couriers.courier_stops(spark, tables).collect()))
    pings = couriers.tracked_pings(landed.read_landed(spark, tables, landed.GPS))
    per_courier = defaultdict(set)
    for r in pings.select("courier_id", "event_time", "lat", "lon").collect():
        per_courier[r[0]].add((r[1], r[2], r[3]))

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = math.radians(b[1] - a[1]), math.radians(b[2] - a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = Counter()
    for courier, points in per_courier.items():
        pts = sorted(points)
        i = 0
        while i < len(pts):
            j = i + 1
            while j < len(pts) and km(pts[i], pts[j]) <= 0.05:
                j += 1
            if (pts[j - 1][0] - pts[i][0]).total_seconds() >= 300:
                want[(courier, pts[i][0], pts[j - 1][0], pts[i][1], pts[i][2], j - i)] += 1
            i = j
    assert got == want


def test_late_audit_matches_arrival_order_scan(spark, tables):
    from parcelflow.streaming import alerts as stream_alerts

    got = {(r["source"], r["hour_start"]): (r["messages"], r["late_messages"])
           for r in stream_alerts.stream_late_event_audit(spark, tables).collect()}
    from parcelflow.functions.times import parse_event_time
    from parcelflow.streaming.jobs import decoded_status

    rows = []
    for source, name, decode in (("gps", landed.GPS_MESSAGES, decoded_gps), ("status", landed.STATUS_MESSAGES, decoded_status)):
        msgs = decode(landed.read_landed(spark, tables, name)).select(
            "message_id", "publish_time", parse_event_time("ts").alias("t")
        ).where(F.col("t").isNotNull())
        rows += [(source, r["publish_time"], r["message_id"], r["t"]) for r in msgs.collect()]
    import datetime as dt

    want = defaultdict(lambda: [0, 0])
    for source in ("gps", "status"):
        seen = None
        for _, _, _, t in sorted(r for r in rows if r[0] == source):
            hour = t.replace(minute=0, second=0, microsecond=0)
            cell = want[(source, hour)]
            cell[0] += 1
            if seen is not None and t < seen - dt.timedelta(minutes=10):
                cell[1] += 1
            seen = t if seen is None else max(seen, t)
    assert got == {k: tuple(v) for k, v in want.items()}
