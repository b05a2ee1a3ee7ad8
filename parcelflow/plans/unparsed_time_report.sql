-- NULL and unparseable time values per landed table.
WITH t AS (
    SELECT 'raw_orders' AS table_name, 'order_ts' AS column_name, order_ts AS v,
           CASE WHEN regexp_matches(regexp_replace(order_ts, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                THEN try_cast(regexp_replace(order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) END IS NOT NULL AS ok
    FROM raw_orders
    UNION ALL
    SELECT 'raw_inventory', 'last_update', last_update,
           regexp_matches(trim(last_update, ' '), '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
           AND try_strptime(trim(last_update, ' '), '%d-%m-%Y %H:%M') IS NOT NULL
    FROM raw_inventory
    UNION ALL
    SELECT 'raw_status', 'ts', ts,
           regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
           AND try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
    FROM raw_status
    UNION ALL
    SELECT 'raw_gps', 'ts', ts,
           regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
           AND try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
    FROM raw_gps
)
SELECT table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(ok, false)) AS unparsed_values
FROM t GROUP BY 1, 2
