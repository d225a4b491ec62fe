-- One row per rotation action for today 2026-11-10 with its days in ascending order:
-- drop the days before 2026-10-26 that hold rows, add the empty window days up to 2026-11-13.
WITH days AS (SELECT DISTINCT CAST(dt AS DATE) AS day FROM log_check_user),
window_days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-10-26', TIMESTAMP '2026-11-13', INTERVAL 1 DAY) g(d)
), changes AS (
    SELECT 'drop' AS action, day FROM days WHERE day < DATE '2026-10-26'
    UNION ALL
    SELECT 'add' AS action, w.day FROM window_days w WHERE w.day NOT IN (SELECT day FROM days)
)
SELECT action, list(day ORDER BY day) AS days FROM changes GROUP BY action
