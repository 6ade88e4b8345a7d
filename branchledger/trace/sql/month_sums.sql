-- uses: statement_kpis
SELECT branch_id, date, src_row_id, deposits AS own_value, current_month_deposits
FROM statement_kpis
