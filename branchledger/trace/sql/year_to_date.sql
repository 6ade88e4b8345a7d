-- uses: period_metrics
SELECT branch_id, date, src_row_id, current_month_deposits, current_year_deposits
FROM period_metrics
