-- Final inventory after rotations on 2026-10-20, 10-21, 10-23, 10-30 and 11-10: every day
-- 2026-10-26 .. 2026-11-13 (0 rows when created empty) and each later day that has rows.
WITH counts AS (
    SELECT CAST(dt AS DATE) AS day, count(*) AS rows FROM log_check_user GROUP BY 1
), window_days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-10-26', TIMESTAMP '2026-11-13', INTERVAL 1 DAY) g(d)
)
SELECT w.day, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM window_days w LEFT JOIN counts c ON c.day = w.day
UNION ALL
SELECT day, CAST(rows AS BIGINT) FROM counts WHERE day > DATE '2026-11-13'
