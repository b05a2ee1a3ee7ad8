-- Open orders whose courier sent no valid ping within 1800 s after the last event.
WITH last_events AS (
    SELECT order_id,
           arg_max_null(courier_id, (ts, CASE status WHEN 'picked_up' THEN 0 WHEN 'in_transit' THEN 1 WHEN 'unknown' THEN 2
                                                WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 4 END, courier_id)) AS courier_id,
           arg_max_null(status, (ts, CASE status WHEN 'picked_up' THEN 0 WHEN 'in_transit' THEN 1 WHEN 'unknown' THEN 2
                                            WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 4 END, courier_id)) AS last_status,
           max(ts) AS last_ts
    FROM curated_status WHERE ts IS NOT NULL GROUP BY order_id
)
SELECT e.order_id, e.courier_id, e.last_status, e.last_ts
FROM last_events e
WHERE e.last_status IN ('picked_up', 'in_transit') AND e.courier_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM located_pings p
      WHERE p.courier_id = e.courier_id AND p.event_time >= e.last_ts
        AND p.event_time <= e.last_ts + INTERVAL 1800 SECOND)
