-- uses: silver_cells, gold_cells
WITH cells AS (
    SELECT 'silver' AS layer, * FROM silver_cells
    UNION ALL
    SELECT 'silver', * REPLACE ('statements_csv' AS table_name) FROM silver_cells
    WHERE table_name = 'tb_branch_financial_statement'
    UNION ALL
    SELECT 'gold', * FROM gold_cells
), by_column AS (
    SELECT
        layer, table_name, column_name, count(*) AS row_count,
        count(DISTINCT text) FILTER (text <> '' OR table_name NOT LIKE '%_csv') AS value_count
    FROM cells
    GROUP BY ALL
)
SELECT
    layer, table_name, max(row_count) AS row_count,
    (count(*) + if(table_name LIKE '%_csv', 1, 0))::INT AS column_count,
    max(value_count) FILTER (column_name = 'branch_id') AS branch_count
FROM by_column
GROUP BY layer, table_name
