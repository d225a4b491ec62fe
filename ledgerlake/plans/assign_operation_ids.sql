-- Inbox rows numbered above the ledger's largest id in order of arrival, then text fields.
SELECT CAST((SELECT max(id_operation) FROM operations)
            + row_number() OVER (ORDER BY received_at ASC NULLS FIRST, dt ASC NULLS FIRST,
                                 id_user ASC NULLS FIRST, id_type_oper ASC NULLS FIRST,
                                 move ASC NULLS FIRST, amount_oper ASC NULLS FIRST) AS BIGINT) AS id_operation,
       received_at, dt, id_user, id_type_oper, move, amount_oper
FROM operation_inbox
