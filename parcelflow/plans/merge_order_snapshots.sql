-- The merged orders table: per order, the representative row of the newest
-- stamped file holding it, with first and last file and whether it is in the
-- newest stamped file.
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
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY stamp DESC, source_file DESC) AS newest_rank,
           first_value(source_file) OVER (PARTITION BY order_id ORDER BY stamp, source_file) AS first_seen_file
    FROM reps
),
newest_file AS (
    SELECT source_file FROM stamped WHERE stamp IS NOT NULL ORDER BY stamp DESC, source_file DESC LIMIT 1
)
SELECT order_id, customer_id, item_id, quantity, price,
       CASE WHEN lower(trim(status, ' ')) IN ('delivered', 'complete') THEN 'delivered'
            WHEN lower(trim(status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
            WHEN lower(trim(status, ' ')) IN ('pending', 'in progress', 'processing') THEN 'pending'
            ELSE 'unknown' END AS status,
       parsed_ts AS order_ts, first_seen_file, source_file AS last_seen_file,
       source_file = (SELECT source_file FROM newest_file) AS in_latest
FROM ranked WHERE newest_rank = 1
