-- uses: statement_kpis
SELECT branch_id, date, src_row_id, net_income, asset, cash_balance, net_interest_margin
FROM statement_kpis
