-- Orders whose events carry two or more couriers, with first and last courier.
SELECT order_id,
       count(DISTINCT courier_id) AS couriers,
       arg_min(courier_id, (ts, courier_id)) FILTER (WHERE ts IS NOT NULL) AS first_courier,
       arg_max(courier_id, (ts, courier_id)) FILTER (WHERE ts IS NOT NULL) AS last_courier
FROM curated_status
WHERE courier_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT courier_id) >= 2
