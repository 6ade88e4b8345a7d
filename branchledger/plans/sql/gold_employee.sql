-- uses: silver_staff
SELECT employee_id, branch_id, name, record_created_date_time
FROM silver_staff
