-- uses: accounts_at_home, branch_account_totals
SELECT
    account_skey, account_id, customer_id, branch_id, account_type, balance, account_open_date,
    account_end_date, status,
    year(account_open_date)::INT AS acc_year, month(account_open_date)::INT AS acc_month,
    total_accounts, current_total_accounts, previous_month_accounts
FROM accounts_at_home
JOIN branch_account_totals USING (branch_id)
