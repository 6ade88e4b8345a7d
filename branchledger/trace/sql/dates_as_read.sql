-- uses: judged_cells
SELECT
    table_name, column_name, text, count(*) AS row_count,
    if(is_bad, NULL, try_strptime(text, '%d-%m-%y')::DATE) AS value
FROM judged_cells
WHERE target_type = 'date' AND table_name <> 'tb_transaction_delivery'
GROUP BY ALL
