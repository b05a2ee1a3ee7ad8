-- Pending demand per item against the curated stock.
WITH demand AS (
    SELECT item_id, count(*) AS pending_orders, CAST(sum(quantity) AS BIGINT) AS pending_units
    FROM curated_orders WHERE status = 'pending' AND item_id IS NOT NULL GROUP BY item_id
),
stock AS (SELECT item_id, max(stock_level) AS stock_level FROM curated_inventory GROUP BY item_id)
SELECT d.item_id, d.pending_orders, d.pending_units, s.stock_level,
       CAST(CASE WHEN s.stock_level IS NULL THEN d.pending_units
                 ELSE greatest(d.pending_units - s.stock_level, 0) END AS BIGINT) AS shortfall
FROM demand d LEFT JOIN stock s USING (item_id)
