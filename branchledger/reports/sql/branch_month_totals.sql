-- uses: statements
SELECT
    branch_id, year(date)::INT AS fin_year, month(date)::INT AS fin_month,
    count(*) AS statement_count,
    coalesce(sum(cash_balance), 0) AS cash_balance,
    coalesce(sum(deposits), 0) AS deposits,
    coalesce(sum(loans), 0) AS loans,
    coalesce(sum(interest_income), 0) AS interest_income,
    coalesce(sum(interest_expense), 0) AS interest_expense,
    coalesce(sum(net_profit), 0) AS net_profit,
    coalesce(sum(asset), 0) AS asset,
    coalesce(sum(liabilites), 0) AS liabilites
FROM statements
WHERE branch_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
