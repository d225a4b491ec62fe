-- Each operation valued exactly at its user's currency rate (NULL rate counts 0).
SELECT o.id_operation, u.id_currency, o.amount_oper, cu.base_rate,
       CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(35, 10)) AS base_amount
FROM operations o
JOIN users u ON o.id_user = u.id_user
JOIN currencies cu ON u.id_currency = cu.id_currency
