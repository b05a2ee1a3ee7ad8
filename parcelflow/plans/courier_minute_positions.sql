-- Each courier's last valid fix per minute.
SELECT courier_id, date_trunc('minute', event_time) AS minute_start,
       arg_max(lat, (event_time, lat, lon)) AS lat, arg_max(lon, (event_time, lat, lon)) AS lon,
       count(*) AS pings
FROM tracked_pings GROUP BY 1, 2
