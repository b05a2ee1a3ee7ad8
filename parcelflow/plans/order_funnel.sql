-- Curated orders reaching each stage.
WITH reached AS (
    SELECT o.order_id,
           bool_or(s.status = 'picked_up') AS picked_up, bool_or(s.status = 'in_transit') AS in_transit,
           bool_or(s.status = 'delivered') AS delivered, bool_or(s.status = 'cancelled') AS cancelled
    FROM curated_orders o LEFT JOIN curated_status s ON s.order_id = o.order_id
    GROUP BY o.order_id
),
totals AS (
    SELECT count(*) AS placed,
           count(*) FILTER (WHERE picked_up) AS picked_up, count(*) FILTER (WHERE in_transit) AS in_transit,
           count(*) FILTER (WHERE delivered) AS delivered, count(*) FILTER (WHERE cancelled) AS cancelled
    FROM reached
)
SELECT stage, orders, orders / placed AS share FROM (
    SELECT 'placed' AS stage, placed AS orders, placed FROM totals
    UNION ALL SELECT 'picked_up', picked_up, placed FROM totals
    UNION ALL SELECT 'in_transit', in_transit, placed FROM totals
    UNION ALL SELECT 'delivered', delivered, placed FROM totals
    UNION ALL SELECT 'cancelled', cancelled, placed FROM totals
)
