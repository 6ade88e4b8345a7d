-- uses: statement_kpis
SELECT branch_id, date, src_row_id, loans, deposits, current_month_loan, current_month_deposits,
    loan_to_deposit_ratio
FROM statement_kpis
