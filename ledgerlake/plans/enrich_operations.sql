-- Each operation with its user's currency and rate, country and type with fee.
SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, o.move, o.amount_oper,
       u.id_currency, cu.base_rate, u.id_country, c.name_country, t.name_oper, t.comission
FROM operations o
JOIN users u ON o.id_user = u.id_user
JOIN currencies cu ON u.id_currency = cu.id_currency
JOIN countries c ON u.id_country = c.id_country
JOIN type_opers t ON o.id_type_oper = t.id_type_oper
