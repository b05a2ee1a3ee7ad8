-- Files, rows and distinct events of every event day.
WITH status_days AS (
    SELECT *, CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                   THEN CAST(CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS DATE)
              END AS event_date
    FROM raw_status
),
gps_days AS (
    SELECT *, CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                   THEN CAST(CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS DATE)
              END AS event_date
    FROM raw_gps
),
copies AS (
    SELECT 'raw_status' AS table_name, event_date, order_id, courier_id, status, ts, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
           source_file FROM status_days
    UNION ALL
    SELECT 'raw_gps', event_date, NULL, courier_id, NULL, ts, lat, lon, source_file FROM gps_days
),
kept AS (
    SELECT table_name, event_date, count(*) AS events
    FROM (SELECT DISTINCT table_name, event_date, order_id, courier_id, status, ts, lat, lon FROM copies) GROUP BY 1, 2
),
came AS (
    SELECT table_name, event_date, count(DISTINCT source_file) AS landed_files, count(*) AS landed_rows FROM copies GROUP BY 1, 2
)
SELECT c.table_name, c.event_date, c.landed_files, c.landed_rows, k.events
FROM came c JOIN kept k ON c.table_name = k.table_name AND c.event_date IS NOT DISTINCT FROM k.event_date
