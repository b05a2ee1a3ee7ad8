-- Per customer: orders, delivered value, first and last order.
SELECT customer_id,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       CAST(coalesce(sum(total_order_value) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(31, 2)) AS delivered_value,
       min(order_ts) AS first_order,
       max(order_ts) AS last_order,
       count(*) >= 2 AS returning
FROM curated_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
