-- Orders, units, value and missing values per canonical status of the
-- curated orders (newest stamped snapshot, one row per order, test orders
-- dropped), over views named after the landed tables.
WITH files AS (
    SELECT DISTINCT source_file,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_orders
),
newest AS (
    SELECT source_file FROM files ORDER BY stamp DESC NULLS LAST, source_file LIMIT 1
),
parsed AS (
    SELECT o.*,
           CASE WHEN regexp_matches(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN try_cast(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) END AS parsed_ts
    FROM raw_orders o
    WHERE o.source_file = (SELECT source_file FROM newest)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY parsed_ts DESC NULLS LAST, customer_id NULLS LAST, item_id NULLS LAST,
                 quantity NULLS LAST, price NULLS LAST, status NULLS LAST, order_ts NULLS LAST) AS rn
    FROM parsed
),
curated AS (
    SELECT quantity,
           CASE WHEN lower(trim(status, ' ')) IN ('delivered', 'complete') THEN 'delivered'
                WHEN lower(trim(status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
                WHEN lower(trim(status, ' ')) IN ('pending', 'in progress', 'processing') THEN 'pending'
                ELSE 'unknown' END AS status,
           CAST(quantity AS DECIMAL(18, 0)) * try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS total_order_value
    FROM ranked
    WHERE rn = 1 AND status IS NOT NULL AND lower(trim(status, ' ')) <> 'test'
)
SELECT status,
       count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_order_value) AS DECIMAL(31, 2)) AS total_value,
       count(*) FILTER (WHERE total_order_value IS NULL) AS missing_value
FROM curated
GROUP BY status
