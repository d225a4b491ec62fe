-- The default-period popularity ranking as text with a caption row at position 0.
WITH counted AS (
    SELECT o.id_type_oper, t.name_oper AS operation_type, count(*) AS operations
    FROM operations o
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
    GROUP BY o.id_type_oper, t.name_oper
)
SELECT 0 AS position, 'Popularity' AS popularity, 'Operation type' AS operation_type,
       'Number of operations' AS operations
UNION ALL
SELECT CAST(p AS INTEGER), CAST(p AS VARCHAR), operation_type, CAST(operations AS VARCHAR)
FROM (SELECT row_number() OVER (ORDER BY operations DESC, operation_type ASC NULLS FIRST,
                                id_type_oper ASC) AS p, * FROM counted)
