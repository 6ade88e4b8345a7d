SELECT employee_id, branch_id, src_row_id FROM tb_branch_employee ORDER BY employee_id NULLS LAST
