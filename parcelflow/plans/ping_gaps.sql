-- Silences of more than 600 s between distinct valid ping times.
WITH times AS (SELECT DISTINCT courier_id, event_time FROM tracked_pings),
paired AS (
    SELECT courier_id, lag(event_time) OVER (PARTITION BY courier_id ORDER BY event_time) AS gap_start,
           event_time AS gap_end
    FROM times
)
SELECT courier_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM paired
WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 600
