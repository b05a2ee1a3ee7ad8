-- Delivery minutes by pick-up hour: count, mean, median and maximum.
WITH per_order AS (
    SELECT o.order_id,
           min(s.ts) FILTER (WHERE s.status = 'picked_up') AS first_pickup,
           min(s.ts) FILTER (WHERE s.status = 'delivered') AS first_delivered
    FROM curated_orders o JOIN curated_status s ON s.order_id = o.order_id
    GROUP BY o.order_id
),
done AS (
    SELECT hour(first_pickup) AS pickup_hour,
           (epoch_us(first_delivered) - epoch_us(first_pickup)) / 60000000.0 AS minutes
    FROM per_order WHERE first_pickup IS NOT NULL AND first_delivered IS NOT NULL
)
SELECT CAST(pickup_hour AS INTEGER) AS pickup_hour, count(*) AS orders, avg(minutes) AS mean_minutes,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM done GROUP BY 1
