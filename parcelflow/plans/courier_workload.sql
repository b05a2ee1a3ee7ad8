-- Time that couriers carried orders per day: the union of all holds, their sum, and the most at one moment.
WITH news AS (
    SELECT DISTINCT order_id, ts, status, courier_id FROM curated_status
    WHERE ts IS NOT NULL AND status <> 'unknown'
),
closed AS (SELECT order_id, min(ts) AS ts FROM news WHERE status IN ('delivered', 'cancelled') GROUP BY order_id),
taken AS (
    SELECT order_id, ts, max(courier_id) AS courier_id FROM news WHERE status IN ('picked_up', 'in_transit') GROUP BY order_id, ts
),
holds AS (
    SELECT t.order_id, t.courier_id, t.ts AS a,
           least(t.ts + INTERVAL 2 HOUR, (SELECT min(n.ts) FROM news n WHERE n.order_id = t.order_id AND n.ts > t.ts)) AS b
    FROM taken t LEFT JOIN closed c USING (order_id)
    WHERE t.courier_id IS NOT NULL AND (c.ts IS NULL OR t.ts < c.ts)
),
parts AS (
    SELECT order_id, courier_id, CAST(a AS DATE) AS day, a, least(b, CAST(CAST(a AS DATE) + 1 AS TIMESTAMP)) AS b FROM holds
    UNION ALL
    SELECT order_id, courier_id, CAST(b AS DATE), CAST(CAST(b AS DATE) AS TIMESTAMP), b FROM holds
    WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > CAST(CAST(b AS DATE) AS TIMESTAMP)
),
reach AS (
    SELECT *, max(b) OVER (PARTITION BY courier_id, day ORDER BY a, b, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM parts
),
busy AS (
    SELECT courier_id, day, sum(greatest(epoch(b) - greatest(epoch(a), coalesce(epoch(before), 0)), 0)) / 60 AS busy,
           sum(epoch(b) - epoch(a)) / 60 AS held, count(DISTINCT order_id) AS orders
    FROM reach GROUP BY courier_id, day
),
at_once AS (
    SELECT p.courier_id, p.day, p.order_id, p.a, count(*) AS n
    FROM parts p JOIN parts q ON q.courier_id = p.courier_id AND q.day = p.day AND q.a <= p.a AND q.b > p.a
    GROUP BY p.courier_id, p.day, p.order_id, p.a
)
SELECT courier_id, day, busy, held, orders, max(n) FROM busy JOIN at_once USING (courier_id, day)
GROUP BY courier_id, day, busy, held, orders
