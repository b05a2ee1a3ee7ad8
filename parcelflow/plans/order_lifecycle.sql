-- One row per curated order with stage times, counts and final status.
WITH per_order AS (
    SELECT order_id,
           min(ts) FILTER (WHERE status = 'picked_up') AS first_pickup,
           min(ts) FILTER (WHERE status = 'in_transit') AS first_transit,
           min(ts) FILTER (WHERE status = 'delivered') AS first_delivered,
           min(ts) FILTER (WHERE status = 'cancelled') AS first_cancelled,
           count(*) AS events,
           count(DISTINCT courier_id) AS couriers,
           arg_max(status, (ts, CASE status WHEN 'picked_up' THEN 0 WHEN 'in_transit' THEN 1 WHEN 'unknown' THEN 2
                                            WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 4 END))
               FILTER (WHERE ts IS NOT NULL) AS final_status
    FROM curated_status
    GROUP BY order_id
)
SELECT o.order_id, o.status AS order_status, p.first_pickup, p.first_transit, p.first_delivered, p.first_cancelled,
       coalesce(p.events, 0) AS events, coalesce(p.couriers, 0) AS couriers,
       (epoch_us(p.first_delivered) - epoch_us(p.first_pickup)) / 60000000.0 AS delivery_minutes,
       p.final_status
FROM curated_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
