-- The largest sum each account paid out within 24 hours and the end of the first such window.
WITH copies AS (SELECT DISTINCT id_operation, dt, id_user, id_type_oper, move, amount_oper FROM operations),
clean AS (SELECT * FROM copies WHERE id_operation IN (
  SELECT id_operation FROM copies GROUP BY id_operation HAVING count(*) = 1)),
windows AS (
  SELECT id_user, dt AS window_end, CAST(sum(amount_oper) OVER w AS DECIMAL(38,5)) AS outflow, count(*) OVER w AS operations
  FROM clean WHERE move = -1 AND dt IS NOT NULL AND id_user IS NOT NULL AND amount_oper IS NOT NULL
  WINDOW w AS (PARTITION BY id_user ORDER BY dt RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW))
SELECT id_user, window_end, outflow, operations FROM windows
QUALIFY row_number() OVER (PARTITION BY id_user ORDER BY outflow DESC, window_end) = 1
