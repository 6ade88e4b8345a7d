-- uses: period_metrics
SELECT branch_id, date, src_row_id, current_year_deposits, pre_year_deposits, total_deposit
FROM period_metrics
