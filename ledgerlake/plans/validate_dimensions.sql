-- Dimension rows breaking length (code points) or range limits: (table_name, id, column_name).
SELECT 'countries' AS table_name, CAST(id_country AS BIGINT) AS id, 'id_country' AS column_name FROM countries WHERE id_country IS NULL OR id_country < 0 OR id_country > 65535
UNION ALL SELECT 'countries', CAST(id_country AS BIGINT), 'name_country' FROM countries WHERE length(name_country) > 50
UNION ALL SELECT 'currencies', CAST(id_currency AS BIGINT), 'id_currency' FROM currencies WHERE id_currency IS NULL OR id_currency < 0 OR id_currency > 65535
UNION ALL SELECT 'currencies', CAST(id_currency AS BIGINT), 'name_currency' FROM currencies WHERE length(name_currency) > 255
UNION ALL SELECT 'type_opers', CAST(id_type_oper AS BIGINT), 'id_type_oper' FROM type_opers WHERE id_type_oper IS NULL OR id_type_oper < 0 OR id_type_oper > 65535
UNION ALL SELECT 'type_opers', CAST(id_type_oper AS BIGINT), 'name_oper' FROM type_opers WHERE length(name_oper) > 255
UNION ALL SELECT 'users', CAST(id_user AS BIGINT), 'id_user' FROM users WHERE id_user IS NULL OR id_user < 0 OR id_user > 4294967295
UNION ALL SELECT 'users', CAST(id_user AS BIGINT), 'id_currency' FROM users WHERE id_currency IS NULL OR id_currency < 0 OR id_currency > 65535
UNION ALL SELECT 'users', CAST(id_user AS BIGINT), 'id_country' FROM users WHERE id_country IS NULL OR id_country < 0 OR id_country > 65535
