-- uses: gold_cells
SELECT
    table_name, table_name IN ('vw_dim_date', 'tb_account', 'tb_branch') AS present_at_stop,
    count(*) // count(DISTINCT column_name) AS row_count,
    (min(text) FILTER (column_name = 'record_created_date_time'))::TIMESTAMP AS first_stamp,
    (max(text) FILTER (column_name = 'record_created_date_time'))::TIMESTAMP AS last_stamp
FROM gold_cells
WHERE table_name <> 'performance_csv'
GROUP BY table_name
