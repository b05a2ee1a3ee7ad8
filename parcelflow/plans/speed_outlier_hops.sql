-- Consecutive distinct pings implying an impossible speed.
WITH pings AS (SELECT DISTINCT courier_id, event_time, lat, lon FROM tracked_pings),
hops AS (
    SELECT courier_id, lag(event_time) OVER w AS from_time, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
           event_time AS to_time, lat AS to_lat, lon AS to_lon
    FROM pings WINDOW w AS (PARTITION BY courier_id ORDER BY event_time, lat, lon)
),
measured AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(to_lat - from_lat) / 2), 2)
               + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - from_lon) / 2), 2)))) AS distance_km,
           epoch(to_time) - epoch(from_time) AS gap
    FROM hops WHERE from_time IS NOT NULL
)
SELECT courier_id, from_time, to_time, from_lat, from_lon, to_lat, to_lon, distance_km,
       CASE WHEN gap > 0 THEN distance_km / (gap / 3600.0) END AS speed_kmh
FROM measured
WHERE (gap > 0 AND distance_km / (gap / 3600.0) > 200) OR (gap = 0 AND distance_km > 0)
