-- Located deliveries per 0.01-degree cell.
WITH deliveries AS (
    SELECT row_number() OVER () AS delivery_no, order_id, courier_id, ts AS delivered_at
    FROM curated_status WHERE status = 'delivered' AND ts IS NOT NULL AND courier_id IS NOT NULL
),
located AS (
    SELECT d.delivery_no, d.courier_id,
           arg_max(p.lat, (p.event_time, p.lat, p.lon)) AS lat, arg_max(p.lon, (p.event_time, p.lat, p.lon)) AS lon
    FROM deliveries d JOIN tracked_pings p
      ON p.courier_id = d.courier_id AND p.event_time <= d.delivered_at
     AND p.event_time >= d.delivered_at - INTERVAL 600 SECOND
    GROUP BY d.delivery_no, d.courier_id
)
SELECT CAST(floor(CAST(CAST(lat AS VARCHAR) AS DECIMAL(12, 6)) * 100) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(CAST(lon AS VARCHAR) AS DECIMAL(12, 6)) * 100) AS INTEGER) AS lon_cell,
       count(*) AS deliveries, count(DISTINCT courier_id) AS couriers
FROM located GROUP BY 1, 2
