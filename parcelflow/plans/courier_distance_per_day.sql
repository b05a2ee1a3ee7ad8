-- Distance per courier and day over consecutive distinct pings, impossible hops dropped.
WITH pings AS (SELECT DISTINCT courier_id, event_time, lat, lon FROM tracked_pings),
hops AS (
    SELECT courier_id,
           lag(event_time) OVER w AS from_time, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
           event_time, lat, lon
    FROM pings
    WINDOW w AS (PARTITION BY courier_id ORDER BY event_time, lat, lon)
),
measured AS (
    SELECT courier_id, from_time,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(lat - from_lat) / 2), 2)
               + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lon - from_lon) / 2), 2)))) AS km,
           epoch(event_time) - epoch(from_time) AS gap
    FROM hops WHERE from_time IS NOT NULL
),
kept AS (
    SELECT * FROM measured
    WHERE NOT ((gap > 0 AND km / (gap / 3600.0) > 200) OR (gap = 0 AND km > 0))
),
days AS (SELECT courier_id, CAST(event_time AS DATE) AS activity_date, count(*) AS pings FROM pings GROUP BY 1, 2),
travel AS (SELECT courier_id, CAST(from_time AS DATE) AS activity_date, count(*) AS hops, sum(km) AS km FROM kept GROUP BY 1, 2)
SELECT d.courier_id, d.activity_date, d.pings, coalesce(t.hops, 0) AS hops, coalesce(t.km, 0.0) AS distance_km
FROM days d LEFT JOIN travel t USING (courier_id, activity_date)
