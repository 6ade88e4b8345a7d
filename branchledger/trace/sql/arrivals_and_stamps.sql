-- uses: silver_statements
SELECT src_row_id, branch_id, loaded_at, record_created_date_time
FROM silver_statements
