-- Every ledger row with its calendar day.
SELECT id_operation, dt, id_user, id_type_oper, move, amount_oper, CAST(dt AS DATE) AS day
FROM operations
