-- Couriers connected through shared orders: group id is the least courier
-- reachable, group size the number of couriers reachable.
WITH links AS (SELECT DISTINCT order_id, courier_id FROM curated_status WHERE courier_id IS NOT NULL),
edges AS (
    SELECT DISTINCT a.courier_id AS src, b.courier_id AS dst
    FROM links a JOIN links b ON a.order_id = b.order_id AND a.courier_id <> b.courier_id
),
reach AS (
    WITH RECURSIVE walk(node, other) AS (
        SELECT DISTINCT courier_id, courier_id FROM links
        UNION
        SELECT w.node, e.dst FROM walk w JOIN edges e ON e.src = w.other
    )
    SELECT node, min(other) AS group_id, count(DISTINCT other) AS group_size FROM walk GROUP BY node
)
SELECT node AS courier_id, group_id, group_size FROM reach
