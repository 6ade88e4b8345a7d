-- uses: latest_account_records
SELECT
    account_id, src_row_id, customer_id, account_type, balance, account_open_date,
    account_end_date, status, changed_at
FROM latest_account_records
