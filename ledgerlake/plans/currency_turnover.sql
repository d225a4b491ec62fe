-- Turnover per account currency in that currency and in the base currency, default period.
SELECT CAST(cu.id_currency AS INTEGER) AS id_currency, cu.name_currency,
       CAST(count(*) AS BIGINT) AS operations,
       CAST(sum(o.amount_oper) AS DECIMAL(38, 5)) AS own_turnover,
       CAST(sum(CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(35, 10))) AS DECIMAL(38, 14)) AS base_turnover
FROM operations o
JOIN users u ON o.id_user = u.id_user
JOIN currencies cu ON u.id_currency = cu.id_currency
WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
GROUP BY cu.id_currency, cu.name_currency
