-- uses: branch_month_totals, gold_branch
SELECT
    fin_year,
    CASE grouping(region, division, branch_id)
        WHEN 0 THEN 'branch' WHEN 1 THEN 'division' WHEN 3 THEN 'region' ELSE 'bank'
    END AS level,
    region, division, branch_id, count(DISTINCT branch_id) AS branch_count,
    sum(net_profit) AS net_profit, sum(interest_income) AS interest_income,
    sum(interest_expense) AS interest_expense,
    sum(loans) / nullif(sum(deposits), 0) AS loan_to_deposit_ratio
FROM branch_month_totals
LEFT JOIN gold_branch USING (branch_id)
GROUP BY fin_year, ROLLUP (region, division, branch_id)
