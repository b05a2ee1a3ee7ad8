-- Per landed table, the file with the greatest valid stamp (NULL last, then name).
WITH names AS (
    SELECT 'raw_orders' AS table_name, source_file FROM raw_orders
    UNION SELECT 'raw_inventory', source_file FROM raw_inventory
    UNION SELECT 'raw_status', source_file FROM raw_status
    UNION SELECT 'raw_gps', source_file FROM raw_gps
),
stamped AS (
    SELECT table_name, source_file,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM names WHERE source_file IS NOT NULL
)
SELECT table_name, source_file, stamp FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY stamp DESC NULLS LAST, source_file) AS k FROM stamped
) WHERE k = 1
