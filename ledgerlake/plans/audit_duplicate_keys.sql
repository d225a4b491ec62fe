-- Key values occurring in two or more rows, with copies and distinct whole rows.
SELECT 'operations' AS table_name, CAST(c.id_operation AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT id_operation, count(*) AS copies FROM operations GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT id_operation, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM operations) GROUP BY 1) d USING (id_operation)
UNION ALL
SELECT 'users' AS table_name, CAST(c.id_user AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT id_user, count(*) AS copies FROM users GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT id_user, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM users) GROUP BY 1) d USING (id_user)
UNION ALL
SELECT 'countries' AS table_name, CAST(c.id_country AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT id_country, count(*) AS copies FROM countries GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT id_country, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM countries) GROUP BY 1) d USING (id_country)
UNION ALL
SELECT 'currencies' AS table_name, CAST(c.id_currency AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT id_currency, count(*) AS copies FROM currencies GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT id_currency, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM currencies) GROUP BY 1) d USING (id_currency)
UNION ALL
SELECT 'type_opers' AS table_name, CAST(c.id_type_oper AS BIGINT) AS key_value,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM (SELECT id_type_oper, count(*) AS copies FROM type_opers GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT id_type_oper, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM type_opers) GROUP BY 1) d USING (id_type_oper)
