-- uses: transactions, accepted_delivery
SELECT
    * EXCLUDE (delivered),
    CASE
        WHEN NOT delivered THEN 'kept'
        WHEN bool_and(delivered) OVER (PARTITION BY transaction_id) THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (
    SELECT *, false AS delivered FROM transactions
    UNION ALL
    SELECT *, true FROM accepted_delivery
)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY loaded_at DESC, src_row_id DESC, delivered
) = 1
