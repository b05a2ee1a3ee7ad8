-- Each valid ping with its courier's latest timed curated status at or before it.
WITH pings AS (SELECT row_number() OVER () AS ping_no, * FROM located_pings),
timed AS (SELECT * FROM curated_status WHERE ts IS NOT NULL),
candidates AS (
    SELECT p.ping_no, s.order_id, s.status, s.ts,
           row_number() OVER (PARTITION BY p.ping_no ORDER BY s.ts DESC, s.order_id DESC, s.status ASC) AS rk
    FROM pings p JOIN timed s ON s.courier_id = p.courier_id AND s.ts <= p.event_time
)
SELECT p.courier_id, p.lat, p.lon, p.event_time, c.order_id, c.status, c.ts AS status_ts
FROM pings p LEFT JOIN candidates c ON c.ping_no = p.ping_no AND c.rk = 1
