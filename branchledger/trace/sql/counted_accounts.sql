-- uses: accounts_enriched
SELECT branch_id, total_accounts, account_id, customer_id, status
FROM accounts_enriched
