-- Delay of landed events behind their event time, per table and band.
WITH rows AS (
    SELECT 'raw_status' AS table_name, ts, source_file FROM raw_status
    UNION ALL
    SELECT 'raw_gps', ts, source_file FROM raw_gps
),
timed AS (
    SELECT table_name,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) END AS t,
           try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM rows
),
delays AS (
    SELECT table_name, CAST(epoch(stamp) - epoch(t) AS BIGINT) AS delay FROM timed
    WHERE t IS NOT NULL AND stamp IS NOT NULL
)
SELECT table_name,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 600 THEN 'on_time' WHEN delay < 3600 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS rows, max(delay) AS max_delay_seconds
FROM delays GROUP BY 1, 2
