WITH keyed (table_name, business_id, src_row_id, content) AS (
    SELECT
        'tb_branch_employee', employee_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id)))
    FROM tb_branch_employee
    UNION ALL
    SELECT
        'tb_customer_account', account_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id)))
    FROM tb_customer_account
    UNION ALL
    SELECT
        'tb_risk_weighted_asset', investment_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id, loaded_at)))
    FROM tb_risk_weighted_asset
    UNION ALL
    SELECT
        'tb_customer_transaction', transaction_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id, loaded_at)))
    FROM tb_customer_transaction
    UNION ALL
    SELECT
        'tb_feedback', feedback_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id, loaded_at)))
    FROM tb_feedback
    UNION ALL
    SELECT
        'tb_complaint', complaint_id, src_row_id,
        json_array(*COLUMNS(* EXCLUDE (src_row_id, loaded_at)))
    FROM tb_complaint
)
SELECT
    table_name, business_id, count(*) AS row_count, count(DISTINCT content) AS version_count,
    min(src_row_id) AS first_row_id, max(src_row_id) AS last_row_id
FROM keyed
WHERE business_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
