-- Delivered value and units per category of the merged item table.
WITH stamped AS (
    SELECT i.*, try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_inventory i
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, item_id ORDER BY _id NULLS LAST) AS rn
        FROM stamped WHERE stamp IS NOT NULL AND item_id IS NOT NULL
    ) WHERE rn = 1
),
items AS (
    SELECT item_id,
           array_to_string(list_transform(string_split(trim(category, ' '), ' '),
               lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ') AS category
    FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY stamp DESC, source_file DESC) AS k FROM reps)
    WHERE k = 1
)
SELECT i.category, count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS units,
       CAST(sum(o.total_order_value) AS DECIMAL(31, 2)) AS value, count(DISTINCT o.item_id) AS items
FROM curated_orders o LEFT JOIN items i ON i.item_id = o.item_id
WHERE o.status = 'delivered'
GROUP BY i.category
