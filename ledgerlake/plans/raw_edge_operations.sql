-- Rows of the default period whose day lies outside the summarised days 2026-10-06 .. 2026-10-19.
SELECT * FROM operations
WHERE dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
  AND NOT (CAST(dt AS DATE) >= DATE '2026-10-06' AND CAST(dt AS DATE) < DATE '2026-10-20')
