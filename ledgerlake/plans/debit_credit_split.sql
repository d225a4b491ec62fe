-- Each operation's base value routed to debit (move -1) or credit (move 1).
WITH j AS (
    SELECT o.id_operation, o.move,
           CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(38, 14)) AS base_gross
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
)
SELECT id_operation, move, base_gross,
       CASE WHEN move = -1 THEN base_gross END AS debit,
       CASE WHEN move = 1 THEN base_gross END AS credit
FROM j
