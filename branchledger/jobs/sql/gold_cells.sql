-- Every value of every table as a row, with its column's name and type.
-- uses: silver_cells, gold_employee, gold_branch, gold_customer, gold_account
-- uses: branch_performance
SELECT 'tb_employee' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM gold_employee
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_branch' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM gold_branch
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_customer' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM gold_customer
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tb_account' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM gold_account
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'performance_csv' AS table_name, column_name, cell.*
FROM (
    SELECT {data_type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS '\0'
    FROM branch_performance
)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT * REPLACE ('vw_' || table_name[4:] AS table_name)
FROM silver_cells
WHERE table_name NOT IN ('tb_branch_employee', 'tb_customer_account')
