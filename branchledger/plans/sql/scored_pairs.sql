-- uses: statement_kpis, risk_scored
SELECT
    s.* EXCLUDE (src_row_id), s.src_row_id AS statement_row_id, r.src_row_id AS investment_row_id,
    investment_amount, risk_weighted_asset, risk_classification,
    sum(coalesce(net_profit, 0) + coalesce(cash_balance, 0)) OVER branch_month
        / nullif(sum(risk_weighted_asset) OVER branch_month, 0) AS capital_adequate_ratio
FROM statement_kpis s
JOIN risk_scored r
    ON s.branch_id = r.branch_id
    AND s.fin_year IS NOT DISTINCT FROM r.fin_year
    AND s.fin_month IS NOT DISTINCT FROM r.fin_month
WINDOW branch_month AS (PARTITION BY s.branch_id, s.fin_year, s.fin_month)
