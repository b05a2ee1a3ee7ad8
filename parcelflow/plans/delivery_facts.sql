-- All orders with their item as it was when ordered, their courier, stage times and distance ridden.
WITH spans AS (
    SELECT order_id, min(ts) FILTER (WHERE status = 'picked_up') AS first_pickup,
           min(ts) FILTER (WHERE status = 'delivered') AS first_delivered
    FROM curated_status GROUP BY order_id
),
deliveries AS (SELECT * FROM spans WHERE first_delivered > first_pickup),
moves AS (
    SELECT order_id, ts, max(courier_id) AS courier_id
    FROM curated_status WHERE ts IS NOT NULL AND status IN ('picked_up', 'in_transit') GROUP BY order_id, ts
),
holds AS (SELECT *, lead(ts) OVER (PARTITION BY order_id ORDER BY ts) AS until FROM moves),
sent AS (
    SELECT DISTINCT courier_id, lat, lon,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$')
                THEN CAST(try_strptime(regexp_replace(ts, 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP)
           END AS event_time
    FROM trip_gps
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
fixes AS (
    SELECT d.order_id, p.event_time, p.lat, p.lon
    FROM deliveries d JOIN holds h USING (order_id) JOIN sent p ON p.courier_id = h.courier_id
    WHERE p.event_time >= h.ts AND (h.until IS NULL OR p.event_time < h.until)
      AND p.event_time >= d.first_pickup AND p.event_time < d.first_delivered
),
hops AS (
    SELECT order_id, event_time, lat, lon, lag(event_time) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM fixes WINDOW w AS (PARTITION BY order_id ORDER BY event_time, lat, lon)
),
measured AS (
    SELECT order_id, epoch(event_time) - epoch(t0) AS gap,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS km
    FROM hops WHERE t0 IS NOT NULL
),
ridden AS (
    SELECT order_id, sum(km) FILTER (WHERE NOT ((gap > 0 AND km / (gap / 3600.0) > 200) OR (gap = 0 AND km > 0))) AS km
    FROM measured GROUP BY order_id
),
ends AS (
    SELECT order_id, count(*) AS pings, min((event_time, lat, lon)) AS a, max((event_time, lat, lon)) AS b
    FROM fixes GROUP BY order_id
),
trip_rows AS (
    SELECT d.order_id, CASE WHEN e.pings >= 2 THEN coalesce(r.km, 0.0) END AS distance_km
    FROM deliveries d LEFT JOIN ends e USING (order_id) LEFT JOIN ridden r USING (order_id)
),
exported AS (
    SELECT * FROM (
        SELECT i.*, f.stamp, row_number() OVER (PARTITION BY i.source_file, i.item_id ORDER BY _id NULLS LAST) AS rn
        FROM raw_inventory i JOIN inventory_files f USING (source_file)
        WHERE f.stamp IS NOT NULL AND i.item_id IS NOT NULL
    ) WHERE rn = 1
),
chosen AS (
    SELECT o.order_id, x.name, x.category, x.warehouse,
           row_number() OVER (PARTITION BY o.order_id ORDER BY coalesce(x.stamp <= o.order_ts, false) DESC,
               CASE WHEN x.stamp <= o.order_ts THEN -epoch(x.stamp) ELSE epoch(x.stamp) END) AS rn
    FROM curated_orders o JOIN exported x ON x.item_id = o.item_id
),
deliverers AS (
    SELECT order_id, courier_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, courier_id DESC NULLS LAST) AS rn
        FROM curated_status WHERE status = 'delivered' AND ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT o.order_id, o.customer_id, o.item_id, array_to_string(list_transform(string_split(trim(c.name, ' '), ' '),
           lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' '),
       array_to_string(list_transform(string_split(trim(c.category, ' '), ' '),
           lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' '), c.warehouse, o.quantity,
       o.status, o.order_ts, o.total_order_value, v.courier_id, s.first_pickup, s.first_delivered,
       (epoch_us(s.first_delivered) - epoch_us(s.first_pickup)) / 60000000.0, t.distance_km
FROM curated_orders o
LEFT JOIN (SELECT * FROM chosen WHERE rn = 1) c ON c.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN deliverers v ON v.order_id = o.order_id
LEFT JOIN spans s ON s.order_id = o.order_id
LEFT JOIN trip_rows t ON t.order_id = o.order_id
