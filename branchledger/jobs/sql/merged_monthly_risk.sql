-- uses: investments
SELECT
    branch_id, year(investment_date)::INT AS fin_year, month(investment_date)::INT AS fin_month,
    count(*) AS investment_count,
    coalesce(sum(investment_amount), 0) * sum(risk_weight_percent) / 100 AS risk_weighted_asset,
    CASE
        WHEN max(loaded_at) < '2024-01-01' THEN 'kept'
        WHEN min(loaded_at) >= '2024-01-01' THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM investments
WHERE branch_id IS NOT NULL AND investment_date IS NOT NULL
GROUP BY ALL
