-- All copies of four operation ids and all operations of one type.
WITH lookups(lookup_column, lookup_value) AS (
    VALUES ('id_operation', 1), ('id_operation', 1024), ('id_operation', 5999), ('id_operation', 99999999), ('id_type_oper', 13)
)
SELECT l.lookup_column, CAST(l.lookup_value AS BIGINT) AS lookup_value, o.*
FROM operations o
JOIN lookups l ON l.lookup_value = CASE l.lookup_column WHEN 'id_operation' THEN o.id_operation ELSE o.id_type_oper END
