-- Per courier and day: valid pings, curated status events and deliveries.
WITH p AS (SELECT courier_id, CAST(event_time AS DATE) AS d, count(*) AS pings FROM tracked_pings GROUP BY 1, 2),
e AS (
    SELECT courier_id, CAST(ts AS DATE) AS d, count(*) AS status_events,
           count(*) FILTER (WHERE status = 'delivered') AS deliveries
    FROM curated_status WHERE courier_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(p.courier_id, e.courier_id) AS courier_id, coalesce(p.d, e.d) AS activity_date,
       coalesce(p.pings, 0) AS pings, coalesce(e.status_events, 0) AS status_events,
       coalesce(e.deliveries, 0) AS deliveries
FROM p FULL JOIN e ON p.courier_id = e.courier_id AND p.d = e.d
