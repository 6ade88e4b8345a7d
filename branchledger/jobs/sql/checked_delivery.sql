-- uses: judged_cells
WITH faults AS (
    SELECT DISTINCT
        src_row_id, column_name,
        list_position(['amount', 'charges', 'age', 'income'], column_name) AS place
    FROM judged_cells
    WHERE table_name = 'tb_transaction_delivery' AND target_type <> 'date'
        AND (is_bad OR (is_missing AND target_type = 'bigint'))
)
SELECT *
FROM (SELECT *, count(*) AS copies FROM tb_transaction_delivery GROUP BY ALL)
LEFT JOIN (
    SELECT src_row_id, string_agg(column_name, ',' ORDER BY place) AS bad_columns
    FROM faults
    GROUP BY src_row_id
) USING (src_row_id)
