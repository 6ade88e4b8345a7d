-- uses: silver_cells
SELECT
    table_name, column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    count(*) AS row_count, count(*) - count(text) AS null_count,
    CASE WHEN data_type IN ('DOUBLE', 'BIGINT')
        AND column_name NOT IN ('src_row_id', 'customer_skey', 'account_skey')
        THEN coalesce(sum(abs(try_cast(text AS DOUBLE))), 0)
    END AS control_total
FROM silver_cells
GROUP BY table_name, column_name, silver_cells.data_type
