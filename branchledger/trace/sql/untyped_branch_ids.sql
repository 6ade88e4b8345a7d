SELECT DISTINCT branch_id AS Branch_ID FROM tb_branch_employee
