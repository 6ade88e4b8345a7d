-- uses: risk_scored
SELECT
    branch_id, fin_year, fin_month, count(*) AS investment_count,
    coalesce(sum(investment_amount), 0) AS amount_total,
    sum(risk_weight_percent)::BIGINT AS weight_total,
    min(risk_weighted_asset) AS risk_weighted_asset
FROM risk_scored
GROUP BY ALL
