-- uses: latest_account_records, transactions
SELECT
    account_id, customer_id, account_type, balance,
    (
        SELECT max(transaction_date) FROM transactions t
        WHERE t.account_id = a.account_id AND transaction_date < '2023-02-01'
    ) AS last_transaction_date
FROM latest_account_records a
WHERE lower(trim(status, ' ')) = 'active' AND account_open_date < '2023-02-01'
    AND NOT EXISTS (
        SELECT 1 FROM transactions t
        WHERE t.account_id = a.account_id AND transaction_date BETWEEN '2023-02-01' AND '2024-01-31'
    )
