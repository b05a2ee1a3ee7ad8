-- Periods of unchanged stock per item over consecutive stamped exports.
WITH stamped AS (
    SELECT i.*, try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_inventory i
),
exports AS (
    SELECT source_file, stamp, row_number() OVER (ORDER BY stamp, source_file) AS e
    FROM (SELECT DISTINCT source_file, stamp FROM stamped WHERE stamp IS NOT NULL)
),
reps AS (
    SELECT * FROM (
        SELECT s.item_id, x.e, CAST(coalesce(s.stock_level, 0) AS INTEGER) AS stock,
               row_number() OVER (PARTITION BY s.source_file, s.item_id ORDER BY s._id NULLS LAST) AS rn
        FROM stamped s JOIN exports x USING (source_file)
        WHERE s.item_id IS NOT NULL
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(e) OVER w IS NULL OR lag(e) OVER w <> e - 1 OR lag(stock) OVER w <> stock
                   THEN 1 ELSE 0 END AS starts
    FROM reps WINDOW w AS (PARTITION BY item_id ORDER BY e)
),
versions AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY e ROWS UNBOUNDED PRECEDING) AS v FROM flagged
),
runs AS (SELECT item_id, v, min(e) AS e_first, max(e) AS e_last, any_value(stock) AS stock FROM versions GROUP BY 1, 2)
SELECT r.item_id, f.stamp AS valid_from, t.stamp AS valid_to, r.stock AS stock_level
FROM runs r JOIN exports f ON f.e = r.e_first LEFT JOIN exports t ON t.e = r.e_last + 1
