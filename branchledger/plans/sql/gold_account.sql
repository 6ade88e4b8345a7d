-- uses: silver_accounts
SELECT
    account_skey, account_id, customer_id, account_type, balance, account_open_date,
    account_end_date, status, record_created_date_time
FROM silver_accounts
