-- After storing the log by day: every day with rows and its row count.
SELECT CAST(dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM log_check_user GROUP BY 1
