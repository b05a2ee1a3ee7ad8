-- The merged item table: per item, the smallest-_id document of the newest
-- stamped export holding it, cleaned as the curated inventory is.
WITH stamped AS (
    SELECT i.*, try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_inventory i
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, item_id ORDER BY _id NULLS LAST) AS rn
        FROM stamped WHERE stamp IS NOT NULL AND item_id IS NOT NULL
    ) WHERE rn = 1
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY stamp DESC, source_file DESC) AS k FROM reps
    ) WHERE k = 1
),
newest_file AS (
    SELECT source_file FROM stamped WHERE stamp IS NOT NULL ORDER BY stamp DESC, source_file DESC LIMIT 1
)
SELECT item_id,
       array_to_string(list_transform(string_split(trim(name, ' '), ' '), lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ') AS name,
       array_to_string(list_transform(string_split(trim(category, ' '), ' '), lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ') AS category,
       warehouse, CAST(coalesce(stock_level, 0) AS INTEGER) AS stock_level,
       coalesce(stock_level, 0) = 0 AS stock_alert_flag,
       CASE WHEN regexp_matches(trim(last_update, ' '), '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
            THEN strftime(try_strptime(trim(last_update, ' '), '%d-%m-%Y %H:%M'), '%Y-%m-%dT%H:%M:%S') END AS last_update,
       source_file AS last_seen_file,
       source_file = (SELECT source_file FROM newest_file) AS active
FROM newest
