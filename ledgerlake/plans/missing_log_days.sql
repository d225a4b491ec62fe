-- Window days for today 2026-11-20 (2026-11-05 .. 2026-11-23) that hold no log row,
-- labelled P + epoch seconds of the next midnight.
WITH window_days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-11-05', TIMESTAMP '2026-11-23', INTERVAL 1 DAY) g(d)
)
SELECT w.day, 'P' || CAST(epoch(CAST(w.day + INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT) AS label
FROM window_days w
WHERE NOT EXISTS (SELECT 1 FROM log_check_user l WHERE CAST(l.dt AS DATE) = w.day)
