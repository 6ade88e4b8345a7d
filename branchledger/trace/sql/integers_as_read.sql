-- uses: judged_cells
SELECT
    table_name, column_name, text, count(*) AS row_count,
    try_cast(text AS BIGINT) AS value
FROM judged_cells
WHERE target_type = 'bigint' AND table_name <> 'tb_transaction_delivery'
GROUP BY ALL
