SELECT DISTINCT ON (customer_id) customer_id, branch_id, src_row_id AS kept_row_id
FROM tb_customer_account
ORDER BY customer_id, src_row_id
