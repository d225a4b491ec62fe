-- Statement of user 1 for the default period: own and base-currency measures per type id
-- and a total row, cut toward zero to 5 places.
WITH joined AS (
    SELECT o.id_user, o.id_type_oper, t.name_oper, o.move,
           CAST(o.amount_oper AS DECIMAL(31, 10)) AS own,
           CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(31, 10)) AS gross,
           CAST(coalesce(t.comission, 0) * 0.01 AS DECIMAL(6, 4)) AS fee,
           CAST((100 - coalesce(t.comission, 0)) * 0.01 AS DECIMAL(6, 4)) AS keep
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
      AND o.id_user = 1
), grouped AS (
    SELECT id_user, id_type_oper, any_value(name_oper) AS name_oper,
           GROUPING(id_type_oper) AS level,
           sum(own) AS turnover,
           sum(CASE WHEN move = -1 THEN own END) AS turnover_debit,
           sum(CASE WHEN move = 1 THEN own END) AS turnover_credit,
           sum(own * fee) AS commission,
           sum(own * keep) AS net,
           sum(CASE WHEN move = -1 THEN own * keep END) AS net_debit,
           sum(CASE WHEN move = 1 THEN own * keep END) AS net_credit,
           sum(gross) AS base_turnover,
           sum(CASE WHEN move = -1 THEN gross END) AS base_turnover_debit,
           sum(CASE WHEN move = 1 THEN gross END) AS base_turnover_credit,
           sum(gross * fee) AS base_commission,
           sum(gross * keep) AS base_net,
           sum(CASE WHEN move = -1 THEN gross * keep END) AS base_net_debit,
           sum(CASE WHEN move = 1 THEN gross * keep END) AS base_net_credit
    FROM joined
    GROUP BY GROUPING SETS ((id_user, id_type_oper), (id_user))
)
SELECT CAST(id_user AS BIGINT) AS user_id,
       CAST(CASE WHEN level = 0 THEN id_type_oper END AS INTEGER) AS id_type_oper,
       CASE WHEN level = 0 THEN name_oper END AS operation_type,
       CAST(level AS INTEGER) AS level,
       CAST(trunc(turnover, 5) AS DECIMAL(30, 5)) AS turnover,
       CAST(trunc(turnover_debit, 5) AS DECIMAL(30, 5)) AS turnover_debit,
       CAST(trunc(turnover_credit, 5) AS DECIMAL(30, 5)) AS turnover_credit,
       CAST(trunc(commission, 5) AS DECIMAL(30, 5)) AS commission,
       CAST(trunc(net, 5) AS DECIMAL(30, 5)) AS net,
       CAST(trunc(net_debit, 5) AS DECIMAL(30, 5)) AS net_debit,
       CAST(trunc(net_credit, 5) AS DECIMAL(30, 5)) AS net_credit,
       CAST(trunc(base_turnover, 5) AS DECIMAL(30, 5)) AS base_turnover,
       CAST(trunc(base_turnover_debit, 5) AS DECIMAL(30, 5)) AS base_turnover_debit,
       CAST(trunc(base_turnover_credit, 5) AS DECIMAL(30, 5)) AS base_turnover_credit,
       CAST(trunc(base_commission, 5) AS DECIMAL(30, 5)) AS base_commission,
       CAST(trunc(base_net, 5) AS DECIMAL(30, 5)) AS base_net,
       CAST(trunc(base_net_debit, 5) AS DECIMAL(30, 5)) AS base_net_debit,
       CAST(trunc(base_net_credit, 5) AS DECIMAL(30, 5)) AS base_net_credit
FROM grouped
