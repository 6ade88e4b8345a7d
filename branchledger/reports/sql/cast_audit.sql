-- uses: judged_cells
SELECT
    table_name, column_name, target_type, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing_count, count(*) FILTER (is_bad) AS bad_count,
    min(src_row_id) FILTER (is_bad) AS first_bad_row_id,
    arg_min(text, src_row_id) FILTER (is_bad) AS first_bad_value
FROM judged_cells
GROUP BY ALL
