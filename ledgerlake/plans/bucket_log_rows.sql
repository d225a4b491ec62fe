-- Each log row's retention bucket for today 2026-11-10: bounds 2026-10-27 .. 2026-11-14,
-- older rows in the first bucket, rows from 2026-11-14 on in MVALUE.
SELECT dt, id_user, id_action,
       CASE WHEN CAST(dt AS DATE) > DATE '2026-11-13' THEN 'MVALUE'
            ELSE 'P' || CAST(epoch(CAST(greatest(CAST(dt AS DATE) + INTERVAL 1 DAY,
                                                 TIMESTAMP '2026-10-27') AS TIMESTAMP)) AS BIGINT)
       END AS bucket
FROM log_check_user
