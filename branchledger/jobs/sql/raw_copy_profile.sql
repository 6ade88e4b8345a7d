-- uses: raw_cells
WITH copied AS (
    SELECT * FROM raw_cells
    WHERE table_name NOT IN ('tb_customer_account', 'tb_transaction_delivery')
)
SELECT
    table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    if(column_name = 'loaded_at', NULL, coalesce(sum(length(text)), 0))::BIGINT AS text_length
FROM copied
GROUP BY table_name, column_name
UNION ALL
SELECT
    table_name, unnest(['src_row_id', 'record_created_date_time']), count(DISTINCT src_row_id),
    0, NULL
FROM copied
GROUP BY table_name
