SELECT
    src_row_id, customer_skey, customer_id, branch_id, employee_id, age, age_level, occupation,
    income, income_level
FROM tb_customer_account
