-- Stock change between neighbouring exports against the units delivered in between.
WITH stamped AS (
    SELECT i.*, try_strptime(nullif(regexp_extract(source_file, '(\d{8}_\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS stamp
    FROM raw_inventory i
),
exports AS (
    SELECT source_file, stamp, row_number() OVER (ORDER BY stamp, source_file) AS e
    FROM (SELECT DISTINCT source_file, stamp FROM stamped WHERE stamp IS NOT NULL)
),
stock AS (
    SELECT item_id, e, stamp, stock FROM (
        SELECT s.item_id, x.e, x.stamp, CAST(coalesce(s.stock_level, 0) AS INTEGER) AS stock,
               row_number() OVER (PARTITION BY s.source_file, s.item_id ORDER BY s._id NULLS LAST) AS rn
        FROM stamped s JOIN exports x USING (source_file)
        WHERE s.item_id IS NOT NULL
    ) WHERE rn = 1
),
pairs AS (
    SELECT a.item_id, a.stamp AS period_start, b.stamp AS period_end, a.stock AS stock_before, b.stock AS stock_after,
           (SELECT coalesce(sum(o.quantity), 0) FROM curated_orders o
            WHERE o.item_id = a.item_id AND o.status = 'delivered' AND o.order_ts >= a.stamp AND o.order_ts < b.stamp) AS units
    FROM stock a JOIN stock b ON a.item_id = b.item_id AND b.e = a.e + 1
)
SELECT item_id, period_start, period_end, stock_before, stock_after, units AS units_delivered,
       stock_after - stock_before + units AS unexplained
FROM pairs
