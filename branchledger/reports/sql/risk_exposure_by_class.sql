-- uses: risk_scored
WITH classes AS (
    SELECT
        branch_id, fin_year, fin_month, risk_classification, count(*) AS investment_count,
        coalesce(sum(investment_amount), 0) AS exposure,
        coalesce(sum(investment_amount * risk_weight_percent / 100), 0) AS weighted_exposure
    FROM risk_scored
    WHERE branch_id IS NOT NULL AND investment_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, weighted_exposure / nullif(sum(weighted_exposure) OVER branch_month, 0) AS weighted_share
FROM classes
WINDOW branch_month AS (PARTITION BY branch_id, fin_year, fin_month)
