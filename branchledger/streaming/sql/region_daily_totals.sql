-- uses: transactions, gold_branch
SELECT
    region, transaction_date, count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in,
    coalesce(-sum(amount) FILTER (amount < 0), 0) AS money_out, coalesce(sum(charges), 0) AS charges
FROM transactions
LEFT JOIN gold_branch USING (branch_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
