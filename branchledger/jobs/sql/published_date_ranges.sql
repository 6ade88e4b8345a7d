-- uses: dated_rows
SELECT
    CASE table_name
        WHEN 'tb_branch_financial_statement' THEN 'vw_financial_statement'
        WHEN 'tb_customer_transaction' THEN 'vw_transaction'
        ELSE 'vw_' || table_name[4:]
    END AS gold_name,
    table_name AS source_name, count(*) AS row_count, count(*) - count(date) AS null_dates,
    min(date) AS first_date, max(date) AS last_date
FROM dated_rows
GROUP BY table_name
