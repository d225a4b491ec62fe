WITH copies AS (SELECT DISTINCT id_operation, dt, id_user, id_type_oper, move, amount_oper FROM operations),
clean AS (SELECT * FROM copies WHERE id_operation IN (
  SELECT id_operation FROM copies GROUP BY id_operation HAVING count(*) = 1)),
changes AS (
  SELECT id_operation, id_user, dt,
         CAST(CASE move WHEN 1 THEN 1 WHEN -1 THEN -1 ELSE 0 END * coalesce(amount_oper, 0) AS DECIMAL(19,5)) AS change
  FROM clean WHERE dt IS NOT NULL AND id_user IS NOT NULL)
SELECT id_operation, id_user, dt, change,
       CAST(sum(change) OVER (PARTITION BY id_user ORDER BY dt, id_operation ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(38,5)) AS balance
FROM changes
