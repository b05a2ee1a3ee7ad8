-- Rows, parsed rows and event-time range per landed file.
WITH t AS (
    SELECT 'raw_orders' AS table_name, source_file,
           CASE WHEN regexp_matches(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN CAST(try_cast(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AS TIMESTAMP) END AS t
    FROM raw_orders
    UNION ALL
    SELECT 'raw_inventory', source_file,
           CASE WHEN regexp_matches(trim(last_update, ' '), '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(trim(last_update, ' '), '%d-%m-%Y %H:%M') END
    FROM raw_inventory
    UNION ALL
    SELECT 'raw_status', source_file,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) END
    FROM raw_status
    UNION ALL
    SELECT 'raw_gps', source_file,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) END
    FROM raw_gps
)
SELECT table_name, source_file, count(*) AS rows, count(t) AS timed_rows, min(t) AS min_time, max(t) AS max_time
FROM t GROUP BY 1, 2
