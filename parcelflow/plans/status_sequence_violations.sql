-- Orders delivered without an earlier pick-up, or both delivered and cancelled.
WITH per_order AS (
    SELECT order_id, count(*) AS events,
           min(ts) FILTER (WHERE status = 'delivered' AND ts IS NOT NULL) AS first_delivered,
           min(ts) FILTER (WHERE status = 'picked_up' AND ts IS NOT NULL) AS first_pickup,
           bool_or(status = 'cancelled' AND ts IS NOT NULL) AS cancelled
    FROM curated_status GROUP BY order_id
)
SELECT order_id, 'delivered_without_pickup' AS violation, first_delivered, events FROM per_order
WHERE first_delivered IS NOT NULL AND (first_pickup IS NULL OR first_pickup > first_delivered)
UNION ALL
SELECT order_id, 'delivered_and_cancelled', first_delivered, events FROM per_order
WHERE first_delivered IS NOT NULL AND cancelled
