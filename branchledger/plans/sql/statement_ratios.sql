-- uses: statements
SELECT
    src_row_id, branch_id, date, year(date)::INT AS fin_year, month(date)::INT AS fin_month,
    interest_income - interest_expense AS net_income,
    round_even(net_income / nullif(asset - cash_balance, 0) * 100, 0) / 100 AS net_interest_margin,
    CASE WHEN branch_id IS NOT NULL AND date IS NOT NULL
        THEN sum(coalesce(loans, 0)) OVER branch_month / nullif(sum(deposits) OVER branch_month, 0)
    END AS loan_to_deposit_ratio
FROM statements
WINDOW branch_month AS (PARTITION BY branch_id, year(date), month(date))
