SELECT * FROM tb_branch_financial_statement
