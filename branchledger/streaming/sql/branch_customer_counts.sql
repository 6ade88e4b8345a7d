-- uses: accounts_at_home
SELECT branch_id, count(DISTINCT [customer_id]) AS total_customers, count(*) AS total_accounts
FROM accounts_at_home
WHERE branch_id IS NOT NULL
GROUP BY branch_id
