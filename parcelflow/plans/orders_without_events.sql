-- Curated orders that no landed status event mentions.
SELECT order_id, status, order_ts
FROM curated_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_status s WHERE s.order_id = o.order_id)
