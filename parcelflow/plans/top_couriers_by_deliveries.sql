-- The ten couriers with the most delivered orders.
SELECT CAST(row_number() OVER (ORDER BY delivered_orders DESC, courier_id) AS INTEGER) AS rank,
       courier_id, delivered_orders
FROM (
    SELECT courier_id, count(DISTINCT order_id) AS delivered_orders
    FROM curated_status WHERE status = 'delivered' AND courier_id IS NOT NULL GROUP BY courier_id
)
QUALIFY rank <= 10
