SELECT 'employee' AS entity, employee_id AS entity_id, count(*) AS row_count
FROM tb_branch_employee GROUP BY ALL
UNION ALL
SELECT DISTINCT 'branch', branch_id, 1 FROM tb_branch_employee
UNION ALL
SELECT DISTINCT 'customer', customer_id, 1 FROM tb_customer_account
UNION ALL
SELECT 'account', account_id, count(*) FROM tb_customer_account GROUP BY ALL
