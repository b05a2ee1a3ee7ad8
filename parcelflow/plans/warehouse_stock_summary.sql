-- Stock position per warehouse of the curated inventory.
SELECT warehouse, count(*) AS rows, count(DISTINCT item_id) AS items,
       CAST(sum(stock_level) AS BIGINT) AS total_stock,
       count(*) FILTER (WHERE stock_alert_flag) AS alerts,
       count(*) FILTER (WHERE stock_level < 0) AS negative_rows
FROM curated_inventory
GROUP BY warehouse
