-- Latest valid position and count of valid pings per courier.
WITH pings AS (
    SELECT courier_id, lat, lon,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END AS event_time
    FROM raw_gps
    WHERE courier_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT courier_id,
       arg_max(event_time, (event_time, lat, lon)) AS event_time,
       arg_max(lat, (event_time, lat, lon)) AS lat,
       arg_max(lon, (event_time, lat, lon)) AS lon,
       count(*) AS valid_pings
FROM pings
WHERE event_time IS NOT NULL
GROUP BY courier_id
