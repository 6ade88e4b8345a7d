-- uses: statement_kpis
SELECT branch_id, date, src_row_id, interest_income, interest_expense, net_income
FROM statement_kpis
