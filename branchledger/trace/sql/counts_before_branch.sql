-- uses: branch_account_totals
SELECT branch_id, current_total_accounts, previous_month_accounts
FROM branch_account_totals
