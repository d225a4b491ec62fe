-- Each operation with the same user's last log entry at or before it.
WITH checks AS (
    SELECT id_user, dt, max(message) AS message
    FROM log_check_user
    WHERE id_user IS NOT NULL
    GROUP BY id_user, dt
)
SELECT o.id_operation, o.dt, o.id_user, c.dt AS last_check_dt,
       CAST(floor(epoch(o.dt) - epoch(c.dt)) AS BIGINT) AS seconds_since_check, c.message
FROM operations o
ASOF LEFT JOIN checks c ON o.id_user = c.id_user AND o.dt >= c.dt
