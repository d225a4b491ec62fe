-- Operation types ranked by count within each country of the operating user, default period.
WITH counted AS (
    SELECT u.id_country, c.name_country, o.id_type_oper, t.name_oper AS operation_type,
           count(*) AS operations
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN countries c ON u.id_country = c.id_country
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
    GROUP BY u.id_country, c.name_country, o.id_type_oper, t.name_oper
)
SELECT CAST(id_country AS INTEGER) AS id_country, name_country,
       CAST(row_number() OVER (PARTITION BY id_country
                               ORDER BY operations DESC, operation_type ASC NULLS FIRST,
                                        id_type_oper ASC) AS INTEGER) AS popularity,
       CAST(id_type_oper AS INTEGER) AS id_type_oper, operation_type,
       CAST(operations AS BIGINT) AS operations
FROM counted
