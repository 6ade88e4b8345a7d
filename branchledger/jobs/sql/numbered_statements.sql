-- uses: silver_statements
SELECT
    row_number() OVER (ORDER BY src_row_id) - 1 AS row_no,
    * REPLACE (nullif(branch_id, '') AS branch_id)
FROM silver_statements
