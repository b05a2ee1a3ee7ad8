-- Shared definitions for the cross-check SQL of the reports: the curated
-- orders of the newest stamped snapshot, the curated status events, and the
-- ping sets used by the courier reports. Views are named after landed tables.
order_files AS (
    SELECT DISTINCT source_file,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_orders
),
newest_order_file AS (
    SELECT source_file FROM order_files ORDER BY stamp DESC NULLS LAST, source_file LIMIT 1
),
parsed_orders AS (
    SELECT o.*,
           CASE WHEN regexp_matches(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN CAST(try_cast(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AS TIMESTAMP)
           END AS parsed_ts
    FROM raw_orders o
    WHERE o.source_file = (SELECT source_file FROM newest_order_file)
),
order_survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY parsed_ts DESC NULLS LAST, customer_id NULLS LAST, item_id NULLS LAST,
                     quantity NULLS LAST, price NULLS LAST, status NULLS LAST, order_ts NULLS LAST) AS rn
        FROM parsed_orders
    ) WHERE rn = 1
),
curated_orders AS (
    SELECT order_id, customer_id, item_id, quantity, price,
           CASE WHEN lower(trim(status, ' ')) IN ('delivered', 'complete') THEN 'delivered'
                WHEN lower(trim(status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
                WHEN lower(trim(status, ' ')) IN ('pending', 'in progress', 'processing') THEN 'pending'
                ELSE 'unknown' END AS status,
           parsed_ts AS order_ts,
           source_file,
           CAST(quantity AS DECIMAL(18, 0)) * try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS total_order_value
    FROM order_survivors
    WHERE status IS NOT NULL AND lower(trim(status, ' ')) <> 'test'
),
curated_status AS (
    SELECT order_id, courier_id,
           CASE WHEN lower(trim(status, ' ')) IN ('picked_up', 'pickup', 'collected') THEN 'picked_up'
                WHEN lower(trim(status, ' ')) IN ('delivered', 'completed') THEN 'delivered'
                WHEN lower(trim(status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
                WHEN lower(trim(status, ' ')) IN ('in_transit', 'on_the_way', 'shipped') THEN 'in_transit'
                ELSE 'unknown' END AS status,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP)
           END AS ts
    FROM raw_status
    WHERE order_id IN (SELECT order_id FROM curated_orders WHERE order_id IS NOT NULL)
),
located_pings AS (
    SELECT courier_id, lat, lon,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP)
           END AS event_time
    FROM raw_gps
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
tracked_pings AS (
    SELECT * FROM located_pings WHERE courier_id IS NOT NULL AND event_time IS NOT NULL
)
,
inventory_files AS (
    SELECT DISTINCT source_file,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_inventory
),
newest_inventory_file AS (
    SELECT source_file FROM inventory_files ORDER BY stamp DESC NULLS LAST, source_file LIMIT 1
),
curated_inventory AS (
    SELECT item_id, name, category, warehouse,
           CAST(coalesce(stock_level, 0) AS INTEGER) AS stock_level,
           coalesce(stock_level, 0) = 0 AS stock_alert_flag
    FROM raw_inventory
    WHERE source_file = (SELECT source_file FROM newest_inventory_file)
)
