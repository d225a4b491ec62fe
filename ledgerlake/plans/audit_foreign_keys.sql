-- Non-NULL references to missing rows, with the number of referencing rows.
SELECT 'operations.id_user' AS relation, CAST(id_user AS BIGINT) AS missing_id, CAST(count(*) AS BIGINT) AS rows
FROM operations WHERE id_user IS NOT NULL AND id_user NOT IN (SELECT id_user FROM users) GROUP BY 2
UNION ALL
SELECT 'operations.id_type_oper', CAST(id_type_oper AS BIGINT), CAST(count(*) AS BIGINT)
FROM operations WHERE id_type_oper IS NOT NULL AND id_type_oper NOT IN (SELECT id_type_oper FROM type_opers) GROUP BY 2
UNION ALL
SELECT 'users.id_country', CAST(id_country AS BIGINT), CAST(count(*) AS BIGINT)
FROM users WHERE id_country IS NOT NULL AND id_country NOT IN (SELECT id_country FROM countries) GROUP BY 2
UNION ALL
SELECT 'users.id_currency', CAST(id_currency AS BIGINT), CAST(count(*) AS BIGINT)
FROM users WHERE id_currency IS NOT NULL AND id_currency NOT IN (SELECT id_currency FROM currencies) GROUP BY 2
