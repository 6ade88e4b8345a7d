-- uses: statements
WITH history AS (
    SELECT branch_id, date_diff('month', DATE '2023-12-01', date) AS month_number, deposits
    FROM statements
    WHERE branch_id IS NOT NULL AND deposits IS NOT NULL AND year(date) BETWEEN 2019 AND 2023
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, month_number ORDER BY date DESC, src_row_id DESC
    ) = 1
), trends AS (
    SELECT
        branch_id, count(*)::INT AS months_used, unnest([1, 2, 3]) AS fin_month,
        regr_slope(deposits, month_number) AS monthly_trend,
        regr_intercept(deposits, month_number) AS december
    FROM history
    GROUP BY branch_id
    HAVING count(*) >= 12
)
SELECT
    branch_id, 2024 AS fin_year, fin_month, months_used, monthly_trend,
    december + monthly_trend * fin_month AS forecast_deposits
FROM trends
