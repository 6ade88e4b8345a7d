-- uses: accounts_at_home
WITH first_rows AS (
    SELECT * FROM accounts_at_home
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_row_id) = 1
), months AS (
    SELECT
        branch_id, year(account_open_date)::INT AS acc_year,
        month(account_open_date)::INT AS acc_month, count(*) AS opened_accounts
    FROM first_rows
    WHERE branch_id IS NOT NULL AND account_open_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, (sum(opened_accounts) OVER so_far)::BIGINT AS accounts_to_date,
    accounts_to_date - opened_accounts AS accounts_before
FROM months
WINDOW so_far AS (PARTITION BY branch_id ORDER BY acc_year, acc_month)
