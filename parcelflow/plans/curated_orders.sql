-- The curated orders table.
SELECT * FROM curated_orders
