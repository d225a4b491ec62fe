-- Balances held and overdrawn per day and currency, valued at the day's rate.
WITH copies AS (SELECT DISTINCT id_operation, dt, id_user, id_type_oper, move, amount_oper FROM operations),
clean AS (SELECT * FROM copies WHERE id_operation IN (
  SELECT id_operation FROM copies GROUP BY id_operation HAVING count(*) = 1)),
changes AS (
  SELECT c.id_user, u.id_currency, CAST(c.dt AS DATE) AS day,
         sum(CASE c.move WHEN 1 THEN 1 WHEN -1 THEN -1 ELSE 0 END * coalesce(c.amount_oper, 0)) AS change
  FROM clean c JOIN users u ON c.id_user = u.id_user WHERE c.dt IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2026-10-01', DATE '2026-11-10', INTERVAL 1 DAY) t(d)),
balances AS (
  SELECT report_date, id_currency, id_user, sum(change) AS balance
  FROM days JOIN changes ON day <= report_date GROUP BY ALL),
sheet AS (
  SELECT report_date, id_currency, count(*) FILTER (balance <> 0) AS accounts,
         CAST(sum(greatest(balance, 0)) AS DECIMAL(38,5)) AS owed,
         CAST(sum(greatest(-balance, 0)) AS DECIMAL(38,5)) AS overdrawn
  FROM balances GROUP BY ALL),
published AS (
  SELECT id_currency, valid_from, arg_max_null(base_rate, id_rate) AS base_rate FROM currency_rates GROUP BY ALL)
SELECT s.report_date, s.id_currency, s.accounts, s.owed, s.overdrawn, r.base_rate AS day_rate,
       CAST(CAST(s.owed - s.overdrawn AS DECIMAL(23,5)) * r.base_rate AS DECIMAL(38,10)) AS base_net
FROM sheet s ASOF LEFT JOIN published r ON r.id_currency = s.id_currency AND r.valid_from <= s.report_date
