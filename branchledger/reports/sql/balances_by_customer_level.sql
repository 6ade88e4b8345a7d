-- uses: latest_account_records
SELECT
    age_level, income_level, account_type, count(*) AS account_count,
    count(DISTINCT customer_id) AS customer_count,
    round(coalesce(sum(balance), 0), 2) AS total_balance,
    list(balance ORDER BY balance NULLS LAST)[(count(balance) + 1) // 2] AS median_balance
FROM latest_account_records
GROUP BY ALL
