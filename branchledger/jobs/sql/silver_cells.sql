-- Every value of every table as a row, with its column's name and type.
-- uses: silver_staff, silver_accounts, silver_statements, silver_investments
-- uses: silver_transactions, silver_feedback, silver_complaints
SELECT 'tb_branch_employee' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_staff
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_customer_account' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_accounts
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_branch_financial_statement' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_statements
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_risk_weighted_asset' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_investments
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_customer_transaction' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_transactions
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_feedback' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_feedback
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_complaint' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM silver_complaints
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_dim_date' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM tb_dim_date
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
