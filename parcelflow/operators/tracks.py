"""Courier tracks: hops between consecutive pings, sessions, gaps and stops."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from parcelflow.operators.sequences import carry_forward, with_previous

MAX_SPEED_KMH = 200.0

# Functions of this module run inside Python workers; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_pings(pings: DataFrame, key: str = "courier_id") -> DataFrame:
    """(key, event_time, lat, lon) without repeats.

    Rows are dealt by key and time before. A task would otherwise hold all
    distinct pings of what it reads, which may be a whole file.
    """
    return pings.select(key, "event_time", "lat", "lon").repartition(key, "event_time").distinct()


def hops(pings: DataFrame, key: str = "courier_id") -> DataFrame:
    """Each distinct ping joined to the previous one of its courier.

    Pings are de-duplicated on (key, event_time, lat, lon) and ordered by
    time, lat, lon. Adds from_time/from_lat/from_lon, distance_km, gap_seconds,
    speed_kmh (NULL for a zero gap) and ``impossible`` (too fast, or a jump
    with no time passing).
    """
    distinct = distinct_pings(pings, key)
    order = ["event_time", "lat", "lon"]
    paired = with_previous(distinct, key, "event_time", order, order, prefix="from_")
    return measured_hops(paired.where(F.col("from_event_time").isNotNull()))


def measured_hops(paired: DataFrame) -> DataFrame:
    """Distance, gap and speed from (from_event_time, from_lat, from_lon) to (event_time, lat, lon)."""
    gap = (F.unix_micros("event_time") - F.unix_micros("from_event_time")) / F.lit(1_000_000)
    dist = haversine_km("from_lat", "from_lon", "lat", "lon")
    paired = (
        paired.withColumn("gap_seconds", gap.cast("double"))
        .withColumn("distance_km", dist)
        .withColumn(
            "speed_kmh",
            F.when(F.col("gap_seconds") > 0, F.col("distance_km") / (F.col("gap_seconds") / 3600.0)),
        )
    )
    impossible = (F.col("speed_kmh") > MAX_SPEED_KMH) | (
        (F.col("gap_seconds") == 0) & (F.col("distance_km") > 0)
    )
    return paired.withColumn("impossible", impossible)


def sessions(pings: DataFrame, gap_seconds: int, key: str = "courier_id") -> DataFrame:
    """Maximal runs of pings with consecutive times at most ``gap_seconds`` apart.

    Runs are first built within each hour of a courier, then joined up across
    hours. A courier has few such pieces, however many pings it sends.
    """
    pieces = pings.select(
        key, F.col("event_time").alias("_start"), F.col("event_time").alias("_end"), F.lit(1).alias("_n")
    ).withColumn("_hour", F.date_trunc("hour", "_start"))
    pieces = _join_runs(pieces, [key, "_hour"], gap_seconds)
    return _join_runs(pieces, [key], gap_seconds).select(
        key,
        F.col("_start").alias("session_start"),
        F.col("_end").alias("session_end"),
        F.col("_n").cast("bigint").alias("pings"),
    )


def _join_runs(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Pieces (_start, _end, _n) of the same keys merged where one follows another within the gap."""
    ordered = Window.partitionBy(*keys).orderBy("_start", "_end")
    gap = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(ordered))
    marked = pieces.withColumn("_new", F.when(gap <= gap_seconds * 1_000_000, 0).otherwise(1))
    return (
        marked.withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_run")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n"))
    )


def gaps(pings: DataFrame, min_gap_seconds: int, key: str = "courier_id") -> DataFrame:
    """Consecutive ping times more than ``min_gap_seconds`` apart."""
    times = with_previous(
        pings.select(key, "event_time"), key, "event_time", ["event_time"], ["event_time"], prefix="prev_"
    )
    seconds = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1_000_000)
    return times.where(seconds > min_gap_seconds).select(
        key,
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        seconds.cast("bigint").alias("gap_seconds"),
    )


def _distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    dphi, dlmb = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlmb / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


# Times are microseconds while stops are searched.
_STOPS = pa.schema(
    {"courier_id": pa.string(), "start": pa.int64(), "end": pa.int64(), "lat": pa.float64(), "lon": pa.float64(), "pings": pa.int64()}
)


def _scan_stops(radius_km: float, min_seconds: int):
    """Finds stops in pings that come segment by segment in order, remembering only the present run."""
    least = min_seconds * 1_000_000

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        courier, start, end, lat0, lon0, pings = None, 0, 0, 0.0, 0.0, 0
        for batch in batches:
            found = []
            for begins, name, at, lat, lon in zip(*(column.to_pylist() for column in batch.columns)):
                if not begins and _distance_km(lat0, lon0, lat, lon) <= radius_km:
                    end, pings = at, pings + 1
                    continue
                if end - start >= least:
                    found.append((courier, start, end, lat0, lon0, pings))
                courier, start, end, lat0, lon0, pings = name, at, at, lat, lon, 1
            yield pa.RecordBatch.from_pylist([dict(zip(_STOPS.names, stop)) for stop in found], _STOPS)
        if end - start >= least:
            yield pa.RecordBatch.from_pylist([dict(zip(_STOPS.names, (courier, start, end, lat0, lon0, pings)))], _STOPS)

    return scan


def stops(pings: DataFrame, radius_m: float = 50.0, min_seconds: int = 300) -> DataFrame:
    """Runs of pings staying within ``radius_m`` of the run's first ping for ``min_seconds``.

    The scan is sequential, but it restarts by itself wherever two
    consecutive pings are more than 2 x radius apart (they cannot share a
    run), so tracks are cut there into independent segments. Those too short
    in time to hold a stop are left out before any Python runs; the others
    pass through it one after another, many in each task.
    """
    radius_km = radius_m / 1000.0
    distinct = distinct_pings(pings)
    order = ["event_time", "lat", "lon"]
    paired = with_previous(distinct, "courier_id", "event_time", order, order, prefix="p_")
    jump = haversine_km("p_lat", "p_lon", "lat", "lon")
    starts = F.when(
        F.col("p_event_time").isNull() | (jump > F.lit(2 * radius_km)),
        F.struct("event_time", "lat", "lon"),
    )
    segmented = carry_forward(paired, "courier_id", "event_time", order, starts, "_segment")
    segment = Window.partitionBy("courier_id", "_segment").orderBy(*order)
    whole = segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasting = segmented.select(
        (F.row_number().over(segment) == 1).alias("begins"), "courier_id", F.unix_micros("event_time").alias("at"), "lat", "lon",
        (F.unix_micros(F.max("event_time").over(whole)) - F.unix_micros("_segment.event_time")).alias("lasts"),
    ).where(F.col("lasts") >= min_seconds * 1_000_000)
    found = lasting.drop("lasts").mapInArrow(
        _scan_stops(radius_km, min_seconds), "courier_id string, start bigint, end bigint, lat double, lon double, pings bigint"
    )
    return found.select(
        "courier_id", F.timestamp_micros("start").alias("stop_start"), F.timestamp_micros("end").alias("stop_end"), "lat", "lon", "pings"
    )


SIMPLIFY_SCHEMA = "courier_id string, session_start timestamp, event_time timestamp, lat double, lon double"


def _cross_track_km(lat, lon, lat1, lon1, lat2, lon2):
    """Distance in km of each point from its own segment (lat1, lon1)-(lat2, lon2), local plane."""
    k = np.pi / 180.0 * EARTH_RADIUS_KM
    c = np.cos(np.radians((lat1 + lat2) / 2.0))
    ax, ay = lon1 * k * c, lat1 * k
    px, py = lon * k * c, lat * k
    dx, dy = lon2 * k * c - ax, lat2 * k - ay
    norm = dx * dx + dy * dy
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(norm == 0, 1.0, norm), 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _douglas_peucker(lat: np.ndarray, lon: np.ndarray, bounds: np.ndarray, tolerance_km: float) -> np.ndarray:
    """Which points stay, of many tracks at once; track i has the points from bounds[i] to bounds[i + 1].

    All stretches between two kept points are split together at their farthest
    points, until none has a point beyond the tolerance.
    """
    keep = np.zeros(len(lat), dtype=bool)
    first, last = bounds[:-1], bounds[1:] - 1
    keep[first] = keep[last] = True
    while True:
        inner = last - first - 1
        first, last, inner = first[inner > 0], last[inner > 0], inner[inner > 0]
        if not len(first):
            return keep
        at = np.cumsum(inner) - inner
        points = np.arange(inner.sum()) + np.repeat(first + 1 - at, inner)
        one, other = np.repeat(first, inner), np.repeat(last, inner)
        far = _cross_track_km(lat[points], lon[points], lat[one], lon[one], lat[other], lon[other])
        most = np.maximum.reduceat(far, at)
        # Of equally far points the first one splits the stretch.
        hits = np.flatnonzero(far == np.repeat(most, inner))
        split = points[hits[np.searchsorted(hits, at)]]
        beyond = most > tolerance_km
        split = split[beyond]
        keep[split] = True
        first, last = np.concatenate([first[beyond], split]), np.concatenate([split, last[beyond]])


def _simplify_chunks(tolerance_km: float):
    """Simplifies chunks that come one after another in order, all whole ones of a batch at once."""

    def simplified(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        bounds = np.append(np.flatnonzero(rows["begins"].to_numpy()), len(rows))
        keep = _douglas_peucker(rows["lat"].to_numpy(), rows["lon"].to_numpy(), bounds, tolerance_km)
        yield from rows.drop_columns(["begins"]).filter(pa.array(keep)).to_batches()

    def simplify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            begins = np.flatnonzero(batch["begins"].to_numpy(zero_copy_only=False))
            if len(begins):
                # The last chunk may go on in the next batch.
                yield from simplified([*waiting, batch.slice(0, begins[-1])])
                waiting, batch = [], batch.slice(begins[-1])
            waiting.append(batch)
        if waiting:
            yield from simplified(waiting)

    return simplify


def label_sessions(pings: DataFrame, gap_seconds: int, key: str = "courier_id") -> DataFrame:
    """Distinct pings (key, event_time, lat, lon) with the start of their session."""
    distinct = distinct_pings(pings, key)
    order = ["event_time", "lat", "lon"]
    paired = with_previous(distinct, key, "event_time", order, ["event_time"], prefix="prev_")
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = F.when(
        F.col("prev_event_time").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col("event_time")
    )
    return carry_forward(paired, key, "event_time", order, starts, "session_start").drop("prev_event_time")


def simplify_tracks(
    pings: DataFrame,
    gap_seconds: int,
    tolerance_m: float = 10.0,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Douglas-Peucker simplification of each session's track within ``tolerance_m``.

    Sessions are cut into time chunks whose first and last points are always
    kept, so every original point stays within tolerance of the simplified
    path and no task holds more than one chunk of any courier's track.
    Consecutive chunks share an endpoint so the kept path stays connected.
    """
    in_session = label_sessions(pings, gap_seconds)
    chunk = F.floor(
        (F.unix_seconds("event_time") - F.unix_seconds("session_start")) / F.lit(chunk_seconds)
    ).cast("long")
    rows = in_session.withColumn("_chunk", chunk)
    # The first point of each chunk is also given to the previous chunk, so
    # consecutive chunks share an endpoint and the path has no breaks.
    first_of_chunk = rows.groupBy("courier_id", "session_start", "_chunk").agg(
        F.min(F.struct("event_time", "lat", "lon")).alias("_f")
    )
    bridges = first_of_chunk.where(F.col("_chunk") > 0).select(
        "courier_id", "session_start", (F.col("_chunk") - 1).alias("_chunk"),
        F.col("_f.event_time").alias("event_time"), F.col("_f.lat").alias("lat"), F.col("_f.lon").alias("lon"),
    )
    cols = ["courier_id", "session_start", "_chunk", "event_time", "lat", "lon"]
    parts = rows.select(*cols).unionByName(bridges.select(*cols))
    ordered = Window.partitionBy("courier_id", "session_start", "_chunk").orderBy("event_time", "lat", "lon")
    begins = (F.row_number().over(ordered) == 1).alias("begins")
    simplified = parts.select(begins, "courier_id", "session_start", "event_time", "lat", "lon").mapInArrow(
        _simplify_chunks(tolerance_m / 1000.0), SIMPLIFY_SCHEMA
    )
    return simplified.distinct()
