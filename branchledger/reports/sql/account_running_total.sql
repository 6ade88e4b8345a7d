-- uses: transactions
SELECT
    src_row_id, account_id, transaction_date, row_number() OVER ledger AS line_no,
    round(coalesce(amount, 0) - coalesce(charges, 0), 2) AS net_amount,
    round(sum(coalesce(amount, 0) - coalesce(charges, 0)) OVER ledger, 2) AS running_total,
    (transaction_date - lag(transaction_date) OVER ledger)::INT AS days_since_previous
FROM transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_date, src_row_id)
