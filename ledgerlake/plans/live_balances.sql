-- Every account's balance over its counted operations.
WITH copies AS (SELECT DISTINCT id_operation, dt, id_user, id_type_oper, move, amount_oper FROM operations),
clean AS (SELECT * FROM copies WHERE id_operation IN (
  SELECT id_operation FROM copies GROUP BY id_operation HAVING count(*) = 1))
SELECT id_user,
       CAST(sum(CASE move WHEN 1 THEN 1 WHEN -1 THEN -1 ELSE 0 END * coalesce(amount_oper, 0)) AS DECIMAL(38,5)) AS balance,
       count(*) AS operations, max(dt) AS last_dt
FROM clean WHERE dt IS NOT NULL AND id_user IS NOT NULL
GROUP BY id_user
