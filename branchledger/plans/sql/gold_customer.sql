-- uses: silver_accounts
SELECT
    customer_skey, customer_id, branch_id, employee_id, age, age_level, occupation, income,
    income_level, record_created_date_time
FROM silver_accounts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_row_id) = 1
