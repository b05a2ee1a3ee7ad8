-- Inserts, updates and deletes between consecutive stamped orders snapshots.
WITH stamped AS (
    SELECT o.*,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp,
           CASE WHEN regexp_matches(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN CAST(try_cast(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AS TIMESTAMP)
           END AS parsed_ts
    FROM raw_orders o
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file, order_id
            ORDER BY parsed_ts DESC NULLS LAST, customer_id NULLS LAST, item_id NULLS LAST,
                     quantity NULLS LAST, price NULLS LAST, status NULLS LAST, order_ts NULLS LAST) AS rn
        FROM stamped WHERE stamp IS NOT NULL AND order_id IS NOT NULL
    ) WHERE rn = 1
),
files AS (SELECT DISTINCT source_file, stamp FROM stamped WHERE stamp IS NOT NULL),
chain AS (
    SELECT source_file AS to_file, lag(source_file) OVER (ORDER BY stamp, source_file) AS from_file FROM files
),
new_side AS (SELECT c.to_file, c.from_file, r.* EXCLUDE (source_file) FROM reps r JOIN chain c ON r.source_file = c.to_file),
old_side AS (SELECT c.to_file, c.from_file, r.* EXCLUDE (source_file) FROM reps r JOIN chain c ON r.source_file = c.from_file),
pairs AS (
    SELECT coalesce(n.from_file, o.from_file) AS from_file, coalesce(n.to_file, o.to_file) AS to_file,
           coalesce(n.order_id, o.order_id) AS order_id,
           o.order_id AS old_id, n.order_id AS new_id, o.status AS old_status, n.status AS new_status,
           (o.customer_id IS NOT DISTINCT FROM n.customer_id AND o.item_id IS NOT DISTINCT FROM n.item_id
            AND o.quantity IS NOT DISTINCT FROM n.quantity AND o.price IS NOT DISTINCT FROM n.price
            AND o.status IS NOT DISTINCT FROM n.status AND o.order_ts IS NOT DISTINCT FROM n.order_ts) AS same
    FROM new_side n FULL JOIN old_side o ON n.to_file = o.to_file AND n.order_id = o.order_id
)
SELECT from_file, to_file, order_id, change, old_status, new_status FROM (
    SELECT from_file, to_file, order_id, old_status, new_status,
           CASE WHEN old_id IS NULL THEN 'insert' WHEN new_id IS NULL THEN 'delete'
                WHEN NOT same THEN 'update' END AS change
    FROM pairs
) WHERE change IS NOT NULL
