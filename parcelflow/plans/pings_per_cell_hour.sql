-- Pings and couriers per 0.01-degree cell and hour.
SELECT CAST(floor(CAST(CAST(lat AS VARCHAR) AS DECIMAL(12, 6)) * 100) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(CAST(lon AS VARCHAR) AS DECIMAL(12, 6)) * 100) AS INTEGER) AS lon_cell,
       date_trunc('hour', event_time) AS hour_start,
       count(*) AS pings, count(DISTINCT courier_id) AS couriers
FROM located_pings WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
