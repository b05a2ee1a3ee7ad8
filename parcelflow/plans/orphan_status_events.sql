-- Status events whose order id no landed order row carries, per order id.
SELECT s.order_id,
       count(*) AS events,
       count(DISTINCT s.courier_id) AS couriers,
       min(s.source_file) AS first_file,
       max(s.source_file) AS last_file
FROM raw_status s
WHERE s.order_id IS NULL
   OR s.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
GROUP BY s.order_id
