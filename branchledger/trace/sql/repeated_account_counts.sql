-- uses: branch_performance
SELECT
    branch_id, total_accounts, current_total_accounts, previous_month_accounts,
    count(*) AS mart_rows
FROM branch_performance
GROUP BY ALL
