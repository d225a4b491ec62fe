-- Daily base-currency turnover, commission and net per country id over the whole ledger.
WITH joined AS (
    SELECT CAST(o.dt AS DATE) AS report_date, u.id_country, c.name_country,
           CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DECIMAL(31, 10)) AS gross,
           CAST(coalesce(t.comission, 0) * 0.01 AS DECIMAL(6, 4)) AS fee,
           CAST((100 - coalesce(t.comission, 0)) * 0.01 AS DECIMAL(6, 4)) AS keep
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    JOIN countries c ON u.id_country = c.id_country
    JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt IS NOT NULL
)
SELECT report_date, CAST(id_country AS INTEGER) AS id_country, name_country,
       CAST(count(*) AS BIGINT) AS operations,
       CAST(sum(gross) AS DECIMAL(38, 14)) AS turnover,
       CAST(sum(gross * fee) AS DECIMAL(38, 14)) AS commission,
       CAST(sum(gross * keep) AS DECIMAL(38, 14)) AS net
FROM joined
GROUP BY report_date, id_country, name_country
