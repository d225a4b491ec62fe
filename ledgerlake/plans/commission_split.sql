-- Each operation split exactly into commission and net, in own and base currency.
WITH j AS (
    SELECT o.id_operation, o.amount_oper,
           CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(31, 10)) AS gross,
           CAST(coalesce(t.comission, 0) * 0.01 AS DECIMAL(6, 4)) AS fee,
           CAST((100 - coalesce(t.comission, 0)) * 0.01 AS DECIMAL(6, 4)) AS keep
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
)
SELECT id_operation,
       CAST(amount_oper * fee AS DECIMAL(38, 14)) AS own_commission,
       CAST(amount_oper * keep AS DECIMAL(38, 14)) AS own_net,
       CAST(gross AS DECIMAL(38, 14)) AS base_gross,
       CAST(gross * fee AS DECIMAL(38, 14)) AS base_commission,
       CAST(gross * keep AS DECIMAL(38, 14)) AS base_net
FROM j
