-- uses: judged_cells
SELECT
    table_name, column_name, text, count(*) AS row_count,
    nullif(try_cast(text AS DOUBLE), 'NaN'::DOUBLE) AS value
FROM judged_cells
WHERE target_type = 'double' AND table_name <> 'tb_transaction_delivery'
GROUP BY ALL
