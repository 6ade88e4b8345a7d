-- uses: statements, investments, branch_account_totals
WITH months AS (
    SELECT
        branch_id, year(date)::INT AS fin_year, month(date)::INT AS fin_month,
        count(*) FILTER (kind = 'statement') AS statement_count,
        count(*) FILTER (kind = 'investment') AS investment_count
    FROM (
        SELECT branch_id, date, 'statement' AS kind FROM statements
        UNION ALL
        SELECT branch_id, investment_date, 'investment' FROM investments
    )
    GROUP BY ALL
)
SELECT
    months.*,
    CASE
        WHEN months.branch_id IS NULL THEN 'no_branch'
        WHEN statement_count = 0 THEN 'no_statement'
        WHEN investment_count = 0 THEN 'no_investment'
        WHEN total_accounts IS NULL THEN 'no_accounts'
        ELSE 'kept'
    END AS outcome,
    if(outcome = 'kept', statement_count * investment_count, 0) AS mart_rows
FROM months
LEFT JOIN branch_account_totals USING (branch_id)
