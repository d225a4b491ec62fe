-- Rejected inbox rows as received, with the fields that break a rule, in field order.
WITH t AS (
    SELECT received_at, dt AS raw_dt, id_user AS raw_id_user, id_type_oper AS raw_id_type_oper,
           move AS raw_move, amount_oper AS raw_amount_oper,
           regexp_replace(dt, '^\s+|\s+$', '', 'g') AS dt,
           regexp_replace(id_user, '^\s+|\s+$', '', 'g') AS id_user,
           regexp_replace(id_type_oper, '^\s+|\s+$', '', 'g') AS id_type_oper,
           regexp_replace(move, '^\s+|\s+$', '', 'g') AS move,
           regexp_replace(amount_oper, '^\s+|\s+$', '', 'g') AS amount_oper
    FROM operation_inbox
), p AS (
    SELECT received_at, raw_dt, raw_id_user, raw_id_type_oper, raw_move, raw_amount_oper,
           CASE WHEN raw_dt IS NULL THEN received_at
                WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS dt,
           CASE WHEN regexp_full_match(id_user, '[0-9]+') THEN TRY_CAST(id_user AS DECIMAL(38, 0)) END AS id_user,
           CASE WHEN regexp_full_match(id_type_oper, '[0-9]+') THEN TRY_CAST(id_type_oper AS DECIMAL(38, 0)) END AS id_type_oper,
           CASE WHEN regexp_full_match(move, '-?[0-9]+') THEN TRY_CAST(move AS DECIMAL(38, 0)) END AS move,
           CASE WHEN regexp_full_match(amount_oper, '-?[0-9]{1,14}(\.[0-9]{1,5})?') THEN TRY_CAST(amount_oper AS DECIMAL(19, 5)) END AS amount_oper
    FROM t
), flagged AS (
    SELECT received_at, raw_dt AS dt, raw_id_user AS id_user, raw_id_type_oper AS id_type_oper,
           raw_move AS move, raw_amount_oper AS amount_oper,
           list_filter([CASE WHEN dt IS NULL THEN 'dt' END,
                        CASE WHEN id_user IS NULL OR NOT (id_user BETWEEN 1 AND 9223372036854775807)
                                  OR TRY_CAST(id_user AS BIGINT) NOT IN (SELECT id_user FROM users) THEN 'id_user' END,
                        CASE WHEN id_type_oper IS NULL OR NOT (id_type_oper BETWEEN 0 AND 65535)
                                  OR TRY_CAST(id_type_oper AS INTEGER) NOT IN (SELECT id_type_oper FROM type_opers) THEN 'id_type_oper' END,
                        CASE WHEN move IS NULL OR NOT (move BETWEEN -128 AND 127) THEN 'move' END,
                        CASE WHEN amount_oper IS NULL THEN 'amount_oper' END], lambda x: x IS NOT NULL) AS failed
    FROM p
)
SELECT * FROM flagged WHERE len(failed) > 0
