-- uses: accounts
SELECT *, coalesce(record_modifed_datetime, record_created_datetime) AS changed_at
FROM accounts
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY changed_at DESC NULLS LAST, src_row_id DESC
) = 1
