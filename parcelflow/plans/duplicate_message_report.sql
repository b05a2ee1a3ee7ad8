-- Redeliveries and publisher retries per message table.
WITH t AS (
    SELECT 'gps_messages' AS table_name, count(*) AS rows, count(DISTINCT message_id) AS distinct_ids,
           count(DISTINCT payload) AS distinct_payloads FROM gps_messages
    UNION ALL
    SELECT 'status_messages', count(*), count(DISTINCT message_id), count(DISTINCT payload) FROM status_messages
)
SELECT table_name, rows, distinct_ids, rows - distinct_ids AS redelivered_rows, distinct_payloads,
       distinct_ids - distinct_payloads AS retried_messages
FROM t
