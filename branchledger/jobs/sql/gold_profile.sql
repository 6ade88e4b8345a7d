-- uses: gold_cells
SELECT
    table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    if(data_type = 'DOUBLE', coalesce(sum(abs(try_cast(text AS DOUBLE))), 0), NULL) AS control_total
FROM gold_cells
GROUP BY table_name, column_name, data_type
