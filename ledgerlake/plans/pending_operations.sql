-- Rows after the last summarised day 2026-10-31 and before today 2026-11-10.
SELECT * FROM operations
WHERE CAST(dt AS DATE) > DATE '2026-10-31' AND CAST(dt AS DATE) < DATE '2026-11-10'
