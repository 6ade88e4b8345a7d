-- uses: period_metrics
SELECT
    branch_id, date, src_row_id, pre_year_deposits,
    lag(branch_id, 12) OVER everything AS from_branch_id, lag(date, 12) OVER everything AS from_date
FROM period_metrics
WINDOW everything AS (ORDER BY branch_id NULLS LAST, date NULLS LAST, src_row_id)
