-- uses: latest_account_records
WITH employees AS (
    SELECT employee_id, branch_id, name FROM tb_branch_employee
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY src_row_id) = 1
), portfolios AS (
    SELECT
        employees.*, count(account_id) AS account_count,
        count(DISTINCT customer_id) AS customer_count,
        round(coalesce(sum(balance), 0), 2) AS total_balance
    FROM employees
    LEFT JOIN latest_account_records USING (employee_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY branch_id ORDER BY customer_count DESC))::INT AS branch_rank
FROM portfolios
