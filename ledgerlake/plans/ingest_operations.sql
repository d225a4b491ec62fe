-- Inbox rows passing every rule, typed and numbered above the ledger's largest id.
WITH t AS (
    SELECT received_at, dt AS raw_dt,
           regexp_replace(dt, '^\s+|\s+$', '', 'g') AS dt,
           regexp_replace(id_user, '^\s+|\s+$', '', 'g') AS id_user,
           regexp_replace(id_type_oper, '^\s+|\s+$', '', 'g') AS id_type_oper,
           regexp_replace(move, '^\s+|\s+$', '', 'g') AS move,
           regexp_replace(amount_oper, '^\s+|\s+$', '', 'g') AS amount_oper
    FROM operation_inbox
), p AS (
    SELECT received_at,
           CASE WHEN raw_dt IS NULL THEN received_at
                WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS dt,
           CASE WHEN regexp_full_match(id_user, '[0-9]+') THEN TRY_CAST(id_user AS DECIMAL(38, 0)) END AS id_user,
           CASE WHEN regexp_full_match(id_type_oper, '[0-9]+') THEN TRY_CAST(id_type_oper AS DECIMAL(38, 0)) END AS id_type_oper,
           CASE WHEN regexp_full_match(move, '-?[0-9]+') THEN TRY_CAST(move AS DECIMAL(38, 0)) END AS move,
           CASE WHEN regexp_full_match(amount_oper, '-?[0-9]{1,14}(\.[0-9]{1,5})?') THEN TRY_CAST(amount_oper AS DECIMAL(19, 5)) END AS amount_oper
    FROM t
), ok AS (
    SELECT received_at, dt, CAST(id_user AS BIGINT) AS id_user, CAST(id_type_oper AS INTEGER) AS id_type_oper,
           CAST(move AS TINYINT) AS move, amount_oper
    FROM p
    WHERE dt IS NOT NULL
      AND id_user BETWEEN 1 AND 9223372036854775807
      AND id_type_oper BETWEEN 0 AND 65535
      AND move BETWEEN -128 AND 127
      AND amount_oper IS NOT NULL
      AND CAST(id_user AS BIGINT) IN (SELECT id_user FROM users)
      AND CAST(id_type_oper AS INTEGER) IN (SELECT id_type_oper FROM type_opers)
)
SELECT CAST((SELECT max(id_operation) FROM operations)
            + row_number() OVER (ORDER BY received_at, dt, id_user, id_type_oper, move, amount_oper) AS BIGINT) AS id_operation,
       CAST(dt AS TIMESTAMP) AS dt, id_user, id_type_oper, move, amount_oper
FROM ok
