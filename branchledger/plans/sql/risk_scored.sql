-- uses: investments
SELECT
    src_row_id, branch_id, investment_date, investment_amount, risk_weight_percent,
    year(investment_date)::INT AS fin_year, month(investment_date)::INT AS fin_month,
    CASE WHEN branch_id IS NOT NULL AND investment_date IS NOT NULL
        THEN sum(coalesce(investment_amount, 0)) OVER branch_month
            * sum(risk_weight_percent) OVER branch_month / 100
    END AS risk_weighted_asset,
    CASE
        WHEN risk_weight_percent >= 50 THEN 'High Risk'
        WHEN risk_weight_percent >= 30 THEN 'Medium Risk'
        ELSE 'Low Risk'
    END AS risk_classification
FROM investments
WINDOW branch_month AS (PARTITION BY branch_id, year(investment_date), month(investment_date))
