-- Sessions: maximal runs of a courier's pings at most 1800 s apart.
WITH ordered AS (
    SELECT courier_id, event_time,
           lag(event_time) OVER (PARTITION BY courier_id ORDER BY event_time) AS prev_time
    FROM tracked_pings
),
flagged AS (
    SELECT *, sum(CASE WHEN prev_time IS NULL OR epoch(event_time) - epoch(prev_time) > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY courier_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
)
SELECT courier_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS pings
FROM flagged
GROUP BY courier_id, session_no
