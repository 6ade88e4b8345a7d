-- Every raw value of the tables that have typed columns, as a row of text.
SELECT 'tb_customer_account' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_customer_account
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_branch_financial_statement' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_branch_financial_statement
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_risk_weighted_asset' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_risk_weighted_asset
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_customer_transaction' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_customer_transaction
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_feedback' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_feedback
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_complaint' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_complaint
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
UNION ALL
SELECT 'tb_transaction_delivery' AS table_name, src_row_id, column_name, text
FROM (
    SELECT src_row_id, COLUMNS(* EXCLUDE (src_row_id))::VARCHAR FROM tb_transaction_delivery
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (src_row_id))))
