-- Rows of the user-check log per calendar day.
SELECT CAST(dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM log_check_user GROUP BY 1
