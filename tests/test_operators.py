"""Operators checked against brute-force versions on small, odd inputs."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from parcelflow.operators.dedupe import first_per_key
from parcelflow.operators.graph import connected_components
from parcelflow.operators.joins import skew_aware_left_join
from parcelflow.operators.sketches import heavy_hitters, stratified_sample
from parcelflow.operators.tracks import distinct_pings, hops


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_skew_aware_left_join_matches_plain_join(spark):
    rnd = random.Random(3)
    left = [("hot", i) for i in range(300)] + [("k%d" % (i % 7), i) for i in range(50)] + [(None, i) for i in range(200)] + [("lonely", 2)]
    left += [("hot", 5)] * 3
    right = [("hot", "s%d" % i) for i in range(9)] + [("k%d" % (i % 5), "r%d" % i) for i in range(20)]
    right += [("solo_right", "x"), (None, "n")]
    rnd.shuffle(left)
    l = spark.createDataFrame(left, "k string, a int")
    r = spark.createDataFrame(right, "k string, b string")
    expected = _rows(l.join(r, "k", "left"))
    for limits in ({"rows_per_task": 40, "pairs_per_task": 200}, {}):
        assert _rows(skew_aware_left_join(l, r, "k", ["k", "a"], **limits).select("k", "a", "b")) == expected


def test_skew_aware_left_join_spreads_a_dominant_key_in_order(spark):
    left = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"), "id")
    right = spark.range(700).select(F.when(F.col("id") < 600, "busy").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"), F.col("id").alias("b"))
    joined = skew_aware_left_join(left, right, "k", ["k", "id"], rows_per_task=3000, pairs_per_task=500_000)
    tasks = joined.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("pairs"), F.min(F.struct("k", "id")).alias("low"), F.max(F.struct("k", "id")).alias("high")
    ).orderBy("task").collect()
    assert sum(t["pairs"] for t in tasks) == left.join(right, "k", "left").count() > 8_000_000
    # Ranges are drawn from a sample, so tasks differ a little.
    assert max(t["pairs"] for t in tasks) < 1.5 * 500_000
    assert all(a["high"] <= b["low"] for a, b in zip(tasks, tasks[1:]))


def test_skew_aware_left_join_moves_rows_and_no_pairs(spark):
    left = spark.range(20_000).select((F.col("id") % 10).cast("string").alias("k"), "id")
    right = spark.range(2000).select((F.col("id") % 10).cast("string").alias("k"), F.col("id").alias("b"))
    joined = skew_aware_left_join(left, right, "k", ["k", "id"])
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    # Neither packed right rows nor pairs stand below or above a shuffle or a sort.
    assert "collect_list" not in plan and "explode" not in plan
    assert plan.index("Join") < plan.index("Sort") < plan.index("Repartition")
    assert joined.count() == 20_000 * 200


def test_repeated_pings_are_sought_after_dealing_rows(spark):
    rows = [("a", k % 40, 1.0, float(k % 2)) for k in range(200)]
    pings = spark.createDataFrame(rows, "courier_id string, at int, lat double, lon double")
    pings = pings.select("courier_id", F.timestamp_seconds("at").alias("event_time"), "lat", "lon").coalesce(1)
    for df in (distinct_pings(pings), hops(pings)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        # The plan is printed from the last step to the first.
        assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
    assert distinct_pings(pings).count() == 40


def test_first_per_key_deals_rows_before_sorting_them(spark):
    df = spark.range(1000).select((F.col("id") % 100).alias("k"), "id").coalesce(1)
    first = first_per_key(df, ["k"], [F.col("id").desc()])
    assert {r["k"]: r["id"] for r in first.collect()} == {k: 900 + k for k in range(100)}
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("REPARTITION") < plan.index("Range")


def test_stratified_sample_quota(spark):
    rows = [("big", i) for i in range(5000)] + [("mid", i) for i in range(150)] + [("tiny", 1), ("tiny", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    sample = stratified_sample(df, "k", 0.01, seed=11, buckets=16).collect()
    counts = Counter(r["k"] for r in sample)
    n = Counter(k for k, _ in rows)
    for key in n:
        assert counts[key] >= 1
        assert abs(counts[key] - 0.01 * n[key]) <= 1
    again = stratified_sample(df, "k", 0.01, seed=11, buckets=16).collect()
    assert Counter(map(tuple, sample)) == Counter(map(tuple, again))
    assert not (Counter(map(tuple, sample)) - Counter(rows))


def test_heavy_hitters_bounds(spark):
    rows = [("shared",)] * 3000 + [("c%d" % (i % 400),) for i in range(20000)] + [("edge",)] * 240
    df = spark.createDataFrame(rows, "k string").repartition(6)
    got = {r["k"]: r for r in heavy_hitters(df, "k", 0.01).collect()}
    n = len(rows)
    truth = Counter(k for (k,) in rows)
    for key, c in truth.items():
        if c / n >= 0.01:
            assert key in got
        if c / n < 0.009:
            assert key not in got
    for key, r in got.items():
        assert abs(r["est_count"] - truth[key]) <= n / 1000


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g")]
    edges += [(f"n{k:03}", f"n{k + 1:03}") for k in range(40)]
    nodes = {x for a, b in edges for x in (a, b) if a != b}
    e = spark.createDataFrame(edges, "src string, dst string")
    rows = connected_components(e).collect()
    got = {r["node"]: r["component"] for r in rows}
    assert len(got) == len(rows)
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in (e for e in edges if e[0] != e[1]):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in nodes:
        groups[find(x)].add(x)
    for members in groups.values():
        assert {got[m] for m in members} == {min(members)}


def _km(a, b):
    import math

    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _track(spark):
    # A made-up courier track: a long stay, a drive, a short stay, a drift, a second stay.
    base = dt.datetime(2026, 3, 2, 8, 0, 0)
    pts, t = [], 0
    for i in range(40):
        pts.append((t, 47.5 + (i % 3) * 0.00005, 19.05))
        t += 15
    for i in range(30):
        pts.append((t, 47.5 + 0.001 * (i + 1), 19.05 + 0.0007 * (i + 1)))
        t += 20
    for i in range(6):
        pts.append((t, 47.531, 19.071))
        t += 30
    for i in range(50):
        pts.append((t, 47.531 + 0.00009 * i, 19.071))
        t += 10
    rows = [("A", base + dt.timedelta(seconds=s), la, lo) for s, la, lo in pts]
    rows += [("B", base + dt.timedelta(seconds=60 * i), 47.4, 19.0) for i in range(8)]
    return rows


def test_stops_match_sequential_scan(spark):
    from parcelflow.operators import tracks

    rows = _track(spark)
    df = spark.createDataFrame(rows, "courier_id string, event_time timestamp, lat double, lon double")
    got = sorted(tuple(r) for r in tracks.stops(df).collect())
    want = []
    for courier in ("A", "B"):
        pts = sorted((t, la, lo) for c, t, la, lo in rows if c == courier)
        i = 0
        while i < len(pts):
            j = i + 1
            while j < len(pts) and _km(pts[i][1:], pts[j][1:]) <= 0.05:
                j += 1
            if (pts[j - 1][0] - pts[i][0]).total_seconds() >= 300:
                want.append((courier, pts[i][0], pts[j - 1][0], pts[i][1], pts[i][2], j - i))
            i = j
    assert got == sorted(want)


def test_tracks_run_many_pieces_in_each_python_call(spark):
    from parcelflow.operators import tracks

    df = spark.createDataFrame(_track(spark), "courier_id string, event_time timestamp, lat double, lon double")
    for found in (tracks.stops(df), tracks.simplify_tracks(df, 1800)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_pieces_of_tracks_go_on_over_batches(spark):
    from parcelflow.operators import tracks

    df = spark.createDataFrame(_track(spark), "courier_id string, event_time timestamp, lat double, lon double")
    whole = [_rows(tracks.stops(df)), _rows(tracks.simplify_tracks(df, 1800, chunk_seconds=600))]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert [_rows(tracks.stops(df)), _rows(tracks.simplify_tracks(df, 1800, chunk_seconds=600))] == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_simplified_track_stays_within_tolerance(spark):
    import numpy as np

    from parcelflow.operators import tracks

    rows = _track(spark)
    df = spark.createDataFrame(rows, "courier_id string, event_time timestamp, lat double, lon double")
    kept = tracks.simplify_tracks(df, 1800, tolerance_m=10.0, chunk_seconds=600).collect()
    for courier in ("A", "B"):
        path = sorted((r["event_time"], r["lat"], r["lon"]) for r in kept if r["courier_id"] == courier)
        pts = sorted((t, la, lo) for c, t, la, lo in rows if c == courier)
        assert path[0] == pts[0] and path[-1] == pts[-1]
        assert len(path) < len(pts)
        for t, la, lo in pts:
            seg = max(k for k in range(len(path)) if path[k][0] <= t)
            a, b = path[seg], path[min(seg + 1, len(path) - 1)]
            d = tracks._cross_track_km(np.array([la]), np.array([lo]), a[1], a[2], b[1], b[2])[0]
            assert d <= 0.0100001
