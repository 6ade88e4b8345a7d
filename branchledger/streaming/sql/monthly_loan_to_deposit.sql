-- uses: branch_month_totals
SELECT
    branch_id, fin_year, fin_month, statement_count, loans, deposits,
    loans / nullif(deposits, 0) AS loan_to_deposit_ratio
FROM branch_month_totals
