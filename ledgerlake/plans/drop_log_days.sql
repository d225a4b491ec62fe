-- Days left after deleting 2026-09-20 .. 2026-09-25 and 2026-12-31, with their row counts.
SELECT CAST(dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM log_check_user
WHERE CAST(dt AS DATE) NOT BETWEEN DATE '2026-09-20' AND DATE '2026-09-25'
  AND CAST(dt AS DATE) <> DATE '2026-12-31'
GROUP BY 1
