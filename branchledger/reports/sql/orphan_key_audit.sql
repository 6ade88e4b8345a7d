-- uses: raw_cells
WITH defined AS (
    SELECT 'branch_id' AS column_name, branch_id AS text FROM tb_branch_employee
    UNION SELECT 'employee_id', employee_id FROM tb_branch_employee
    UNION SELECT 'customer_id', customer_id FROM tb_customer_account
    UNION SELECT 'account_id', account_id FROM tb_customer_account
)
SELECT
    table_name, used.column_name, count(*) AS row_count, count(*) - count(used.text) AS null_rows,
    count(used.text) FILTER (defined.text IS NULL) AS orphan_rows,
    count(DISTINCT used.text) FILTER (defined.text IS NULL) AS orphan_ids
FROM raw_cells used
LEFT JOIN defined ON used.column_name = defined.column_name AND used.text = defined.text
WHERE table_name <> 'tb_transaction_delivery' AND (
    used.column_name IN ('branch_id', 'employee_id')
    OR used.column_name IN ('customer_id', 'account_id') AND table_name <> 'tb_customer_account'
)
GROUP BY ALL
