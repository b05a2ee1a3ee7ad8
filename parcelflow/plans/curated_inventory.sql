-- The curated inventory of the newest stamped export.
SELECT item_id,
       array_to_string(list_transform(string_split(trim(name, ' '), ' '),
           lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ') AS name,
       array_to_string(list_transform(string_split(trim(category, ' '), ' '),
           lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ') AS category,
       warehouse,
       CAST(coalesce(stock_level, 0) AS INTEGER) AS stock_level,
       CASE WHEN regexp_matches(trim(last_update, ' '), '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
            THEN strftime(try_strptime(trim(last_update, ' '), '%d-%m-%Y %H:%M'), '%Y-%m-%dT%H:%M:%S') END AS last_update,
       coalesce(stock_level, 0) = 0 AS stock_alert_flag
FROM raw_inventory
WHERE source_file = (SELECT source_file FROM newest_inventory_file)
