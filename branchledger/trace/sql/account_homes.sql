-- uses: accounts_at_home
SELECT
    src_row_id, home.account_id, home.customer_id, own.branch_id AS named_branch_id, home.branch_id
FROM accounts_at_home home
JOIN tb_customer_account own USING (src_row_id)
