-- uses: raw_cells
WITH labels (table_name, column_name, label) AS (
    SELECT table_name, column_name, text FROM raw_cells
    WHERE table_name <> 'tb_transaction_delivery' AND column_name IN (
        'age_level', 'occupation', 'income_level', 'account_type', 'status', 'asset_class',
        'transaction_type', 'channel', 'category'
    )
    UNION ALL
    SELECT 'tb_branch_employee', unnest(['region', 'division']), unnest([region, division])
    FROM tb_branch_employee
), spellings AS (
    SELECT *, count(*) AS row_count FROM labels GROUP BY ALL
)
SELECT *, first_value(label) OVER alike AS usual_label
FROM spellings
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(trim(label, ' ')) ORDER BY row_count DESC, label
)
QUALIFY label <> usual_label
