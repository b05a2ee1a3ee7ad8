-- Pending orders served from their item's stock in the order they came.
WITH stock AS (SELECT item_id, greatest(max(stock_level), 0) AS units FROM curated_inventory GROUP BY item_id),
queue AS (
    SELECT order_id, item_id, order_ts, CAST(greatest(coalesce(quantity, 0), 0) AS BIGINT) AS ordered
    FROM curated_orders WHERE status = 'pending' AND item_id IS NOT NULL
),
summed AS (
    SELECT *, sum(ordered) OVER (PARTITION BY item_id ORDER BY order_ts NULLS LAST, order_id NULLS LAST
                                 ROWS UNBOUNDED PRECEDING) AS upto
    FROM queue
),
served AS (
    SELECT s.*, CAST(greatest(least(ordered, coalesce(units, 0) - (upto - ordered)), 0) AS BIGINT) AS got
    FROM summed s LEFT JOIN stock USING (item_id)
)
SELECT order_id, item_id, order_ts, ordered, got, ordered - got FROM served
