-- uses: accounts
WITH states AS (
    SELECT
        account_id, account_type, status, balance,
        coalesce(record_modifed_datetime, record_created_datetime) AS valid_from
    FROM accounts
    WHERE account_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, valid_from ORDER BY src_row_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
        OR account_type IS DISTINCT FROM lag(account_type) OVER in_time
        OR status IS DISTINCT FROM lag(status) OVER in_time
        OR balance IS DISTINCT FROM lag(balance) OVER in_time
)
SELECT
    *, (row_number() OVER in_order)::INT AS version, lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY account_id ORDER BY valid_from)
