-- uses: accounts_at_home
WITH running AS (
    SELECT
        branch_id, count(*) AS total_accounts,
        (sum(count(*)) OVER (ORDER BY branch_id))::BIGINT AS current_total_accounts
    FROM accounts_at_home
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT *, lag(current_total_accounts, 1, 0) OVER (ORDER BY branch_id) AS previous_month_accounts
FROM running
