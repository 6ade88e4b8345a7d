-- uses: branch_month_totals, risk_exposure_by_class
WITH months AS (
    SELECT
        branch_id, fin_year, fin_month, net_profit + cash_balance AS capital,
        coalesce(sum(weighted_exposure), 0) AS weighted_exposure
    FROM branch_month_totals
    LEFT JOIN risk_exposure_by_class USING (branch_id, fin_year, fin_month)
    GROUP BY ALL
)
SELECT *, capital / nullif(weighted_exposure, 0) AS capital_ratio FROM months
