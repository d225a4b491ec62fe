-- Operation types used in the default period numbered by descending count,
-- then name (binary, NULL first), then id.
WITH counted AS (
    SELECT o.id_type_oper, t.name_oper AS operation_type, count(*) AS operations
    FROM operations o
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
    GROUP BY o.id_type_oper, t.name_oper
)
SELECT CAST(row_number() OVER (ORDER BY operations DESC, operation_type ASC NULLS FIRST,
                                      id_type_oper ASC) AS INTEGER) AS popularity,
       CAST(id_type_oper AS INTEGER) AS id_type_oper, operation_type,
       CAST(operations AS BIGINT) AS operations
FROM counted
