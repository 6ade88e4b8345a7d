-- uses: statement_kpis
SELECT
    branch_id, date, src_row_id, net_income / nullif(asset - cash_balance, 0) AS exact_margin,
    net_interest_margin
FROM statement_kpis
