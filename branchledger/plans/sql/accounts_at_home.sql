-- uses: accounts, gold_customer
SELECT a.* REPLACE (c.branch_id AS branch_id)
FROM accounts a
JOIN gold_customer c ON a.customer_id IS NOT DISTINCT FROM c.customer_id
