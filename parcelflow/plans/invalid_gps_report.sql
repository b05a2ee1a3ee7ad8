-- Landed GPS rows counted by their first coordinate defect.
SELECT reason, count(*) AS rows, count(DISTINCT courier_id) AS couriers
FROM (
    SELECT courier_id,
           CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
                WHEN isnan(lat) OR isnan(lon) OR isinf(lat) OR isinf(lon) THEN 'not_finite'
                WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range'
                WHEN lat = 0 AND lon = 0 THEN 'zero_fix'
                ELSE 'valid' END AS reason
    FROM raw_gps
)
GROUP BY reason
