-- Daily count and value of curated orders by outcome.
SELECT CAST(order_ts AS DATE) AS order_date,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(31, 2)) AS total_value,
       CAST(coalesce(sum(total_order_value) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(31, 2)) AS delivered_value
FROM curated_orders
GROUP BY 1
