-- Stored days before the window of today 2026-11-10 (that is, before 2026-10-26) with rows.
SELECT CAST(dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM log_check_user
WHERE CAST(dt AS DATE) < DATE '2026-10-26'
GROUP BY 1
