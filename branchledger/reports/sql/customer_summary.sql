-- uses: gold_customer, transactions, feedback
SELECT
    customer_id, branch_id,
    (
        SELECT count(DISTINCT account_id) FROM tb_customer_account WHERE customer_id = c.customer_id
    ) AS account_count,
    (SELECT count(*) FROM transactions WHERE customer_id = c.customer_id) AS transaction_count,
    (
        SELECT coalesce(sum(charges), 0) FROM transactions WHERE customer_id = c.customer_id
    ) AS charges,
    (
        SELECT max(transaction_date) FROM transactions WHERE customer_id = c.customer_id
    ) AS last_transaction_date,
    (SELECT count(*) FROM tb_complaint WHERE customer_id = c.customer_id) AS complaint_count,
    (
        SELECT nps FROM feedback WHERE customer_id = c.customer_id AND nps BETWEEN 0 AND 10
        ORDER BY response_date DESC NULLS LAST, src_row_id DESC LIMIT 1
    ) AS latest_nps
FROM gold_customer c
WHERE customer_id IS NOT NULL
