-- Ledger rows breaking NOT NULL or unsigned-range rules, with the failed columns in schema order.
WITH flagged AS (
    SELECT id_operation,
           list_filter([CASE WHEN id_operation < 0 THEN 'id_operation' END,
                        CASE WHEN dt IS NULL THEN 'dt' END,
                        CASE WHEN id_user IS NULL OR id_user < 0 OR id_user > 4294967295 THEN 'id_user' END,
                        CASE WHEN id_type_oper IS NULL OR id_type_oper < 0 OR id_type_oper > 65535 THEN 'id_type_oper' END,
                        CASE WHEN move IS NULL THEN 'move' END,
                        CASE WHEN amount_oper IS NULL THEN 'amount_oper' END], lambda x: x IS NOT NULL) AS violations
    FROM operations
)
SELECT id_operation, violations FROM flagged WHERE len(violations) > 0
