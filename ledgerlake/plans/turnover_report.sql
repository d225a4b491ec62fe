-- Turnover report by country and operation type with subtotals and a grand total,
-- for 2026-10-05 14:00:00 <= dt <= 2026-10-20 14:00:00 (DuckDB dialect).
WITH joined AS (
    SELECT c.name_country, t.name_oper, o.move,
           CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(31, 10)) AS gross,
           CAST(coalesce(t.comission, 0) * 0.01 AS DECIMAL(6, 4)) AS fee,
           CAST((100 - coalesce(t.comission, 0)) * 0.01 AS DECIMAL(6, 4)) AS keep
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    JOIN countries c ON u.id_country = c.id_country
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
), rolled AS (
    SELECT name_country, name_oper,
           GROUPING(name_country) + GROUPING(name_oper) AS level,
           sum(gross) AS turnover,
           sum(CASE WHEN move = -1 THEN gross END) AS turnover_debit,
           sum(CASE WHEN move = 1 THEN gross END) AS turnover_credit,
           sum(gross * fee) AS commission,
           sum(gross * keep) AS net,
           sum(CASE WHEN move = -1 THEN gross * keep END) AS net_debit,
           sum(CASE WHEN move = 1 THEN gross * keep END) AS net_credit
    FROM joined
    GROUP BY ROLLUP (name_country, name_oper)
    HAVING count(*) > 0
)
SELECT CASE level WHEN 0 THEN name_country
                  WHEN 1 THEN 'Total for country ' || name_country || ':'
                  ELSE 'Total for all countries:' END AS country,
       CASE WHEN level = 0 THEN name_oper END AS operation_type,
       CAST(trunc(turnover, 5) AS DECIMAL(30, 5)) AS turnover,
       CAST(trunc(turnover_debit, 5) AS DECIMAL(30, 5)) AS turnover_debit,
       CAST(trunc(turnover_credit, 5) AS DECIMAL(30, 5)) AS turnover_credit,
       CAST(trunc(commission, 5) AS DECIMAL(30, 5)) AS commission,
       CAST(trunc(net, 5) AS DECIMAL(30, 5)) AS net,
       CAST(trunc(net_debit, 5) AS DECIMAL(30, 5)) AS net_debit,
       CAST(trunc(net_credit, 5) AS DECIMAL(30, 5)) AS net_credit,
       CAST(level AS INTEGER) AS level
FROM rolled
