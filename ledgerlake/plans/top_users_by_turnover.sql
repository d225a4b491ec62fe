-- The 100 users with the largest base-currency turnover in the default period.
WITH per_user AS (
    SELECT o.id_user,
           CAST(sum(CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(35, 10))) AS DECIMAL(38, 14)) AS turnover,
           count(*) AS operations
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
    GROUP BY o.id_user
), ranked AS (
    SELECT row_number() OVER (ORDER BY turnover DESC NULLS LAST, id_user ASC) AS rank, *
    FROM per_user
)
SELECT CAST(rank AS INTEGER) AS rank, CAST(id_user AS BIGINT) AS id_user, turnover,
       CAST(operations AS BIGINT) AS operations
FROM ranked
WHERE rank <= 100
