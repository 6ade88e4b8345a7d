-- uses: previous_years
SELECT
    branch_id, date, src_row_id, pre_year_deposits,
    from_branch_id IS NULL OR from_date IS NULL AS is_filled
FROM previous_years
