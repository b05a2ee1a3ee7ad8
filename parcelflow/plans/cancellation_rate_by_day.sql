-- Share of curated orders cancelled per order date.
SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM curated_orders WHERE order_ts IS NOT NULL GROUP BY 1
