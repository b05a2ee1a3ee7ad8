-- Per-courier workload and outcomes from curated status events.
SELECT courier_id,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'delivered') AS delivered_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(*) AS events, min(ts) AS first_event, max(ts) AS last_event,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') / count(DISTINCT order_id) AS cancel_rate
FROM curated_status
WHERE courier_id IS NOT NULL
GROUP BY courier_id
