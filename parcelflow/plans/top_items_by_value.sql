-- The 20 items with the greatest delivered value.
WITH per_item AS (
    SELECT item_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(total_order_value) AS DECIMAL(31, 2)) AS value
    FROM curated_orders
    WHERE status = 'delivered' AND item_id IS NOT NULL AND total_order_value IS NOT NULL
    GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, item_id) AS INTEGER) AS rank, item_id, orders, units, value
FROM per_item
QUALIFY rank <= 20
