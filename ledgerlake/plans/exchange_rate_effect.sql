-- Turnover per day and currency at the day's rate and at the current one.
WITH published AS (
    SELECT id_currency, valid_from, arg_max_null(base_rate, id_rate) AS base_rate
    FROM currency_rates
    GROUP BY id_currency, valid_from
), daily AS (
    SELECT CAST(o.dt AS DATE) AS report_date, u.id_currency, cu.base_rate AS current_rate,
           CAST(sum(o.amount_oper) AS DECIMAL(38, 5)) AS own_turnover
    FROM operations o
    JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    WHERE o.dt IS NOT NULL
    GROUP BY 1, 2, 3
), rated AS (
    SELECT d.*, r.base_rate AS day_rate
    FROM daily d ASOF LEFT JOIN published r ON r.id_currency = d.id_currency AND r.valid_from <= d.report_date
), valued AS (
    SELECT *, CAST(CAST(own_turnover AS DECIMAL(23, 5)) * coalesce(day_rate, 0) AS DECIMAL(38, 14)) AS day_turnover,
           CAST(CAST(own_turnover AS DECIMAL(23, 5)) * coalesce(current_rate, 0) AS DECIMAL(38, 14)) AS current_turnover
    FROM rated
)
SELECT report_date, id_currency, own_turnover, day_rate, current_rate, day_turnover, current_turnover,
       CASE WHEN day_rate IS NOT NULL AND current_rate IS NOT NULL THEN current_turnover - day_turnover END AS rate_effect
FROM valued
