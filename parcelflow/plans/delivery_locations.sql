-- Each delivery with the courier's last valid fix in the ten minutes before it.
WITH deliveries AS (
    SELECT row_number() OVER () AS delivery_no, order_id, courier_id, ts AS delivered_at
    FROM curated_status WHERE status = 'delivered' AND ts IS NOT NULL AND courier_id IS NOT NULL
),
candidates AS (
    SELECT d.delivery_no, p.lat, p.lon, p.event_time,
           row_number() OVER (PARTITION BY d.delivery_no ORDER BY p.event_time DESC, p.lat DESC, p.lon DESC) AS rk
    FROM deliveries d JOIN tracked_pings p
      ON p.courier_id = d.courier_id AND p.event_time <= d.delivered_at
     AND p.event_time >= d.delivered_at - INTERVAL 600 SECOND
)
SELECT d.order_id, d.courier_id, d.delivered_at, c.lat, c.lon,
       CAST(epoch(d.delivered_at) - epoch(c.event_time) AS BIGINT) AS fix_age_seconds
FROM deliveries d LEFT JOIN candidates c ON c.delivery_no = d.delivery_no AND c.rk = 1
