-- One row per distinct landed status event of a curated order, with its
-- canonical status, strict time and the earliest file that carried it.
WITH events AS (
    SELECT order_id, courier_id, status AS raw_status, ts AS raw_ts, source_file,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_status
),
firsts AS (
    SELECT order_id, courier_id, raw_status, raw_ts,
           arg_min(source_file, (stamp IS NULL, stamp, source_file)) AS first_file
    FROM events GROUP BY ALL
)
SELECT order_id, courier_id, raw_status, raw_ts,
       CASE WHEN lower(trim(raw_status, ' ')) IN ('picked_up', 'pickup', 'collected') THEN 'picked_up'
            WHEN lower(trim(raw_status, ' ')) IN ('delivered', 'completed') THEN 'delivered'
            WHEN lower(trim(raw_status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
            WHEN lower(trim(raw_status, ' ')) IN ('in_transit', 'on_the_way', 'shipped') THEN 'in_transit'
            ELSE 'unknown' END AS status,
       CASE WHEN regexp_matches(raw_ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
            THEN CAST(try_strptime(regexp_replace(raw_ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) END AS ts,
       first_file
FROM firsts
WHERE order_id IN (SELECT order_id FROM curated_orders WHERE order_id IS NOT NULL)
