-- User 1's operations in the default period with currency, type and age on 2026-11-10.
SELECT o.id_operation, o.dt, t.name_oper, o.move, o.amount_oper, u.id_currency, cu.base_rate, t.comission,
       CAST(date_diff('day', CAST(o.dt AS DATE), DATE '2026-11-10') AS INTEGER) AS days_ago
FROM operations o
JOIN users u ON o.id_user = u.id_user
JOIN currencies cu ON u.id_currency = cu.id_currency
JOIN type_opers t ON o.id_type_oper = t.id_type_oper
WHERE o.id_user = 1
  AND o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
