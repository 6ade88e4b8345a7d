-- uses: branch_account_totals
SELECT branch_id, total_accounts, current_total_accounts
FROM branch_account_totals
