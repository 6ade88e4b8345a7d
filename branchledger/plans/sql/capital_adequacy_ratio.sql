-- uses: scored_pairs
SELECT
    branch_id, fin_year, fin_month,
    count(DISTINCT statement_row_id) AS statement_count,
    count(DISTINCT investment_row_id) AS investment_count,
    min(risk_weighted_asset) AS risk_weighted_asset,
    min(capital_adequate_ratio) AS capital_adequate_ratio
FROM scored_pairs
WHERE fin_year IS NOT NULL
GROUP BY ALL
