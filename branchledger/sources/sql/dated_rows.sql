-- uses: statements, investments, transactions, feedback, complaints
SELECT 'tb_branch_financial_statement' AS table_name, date, loaded_at FROM statements
UNION ALL
SELECT 'tb_risk_weighted_asset', investment_date, loaded_at FROM investments
UNION ALL
SELECT 'tb_customer_transaction', transaction_date, loaded_at FROM transactions
UNION ALL
SELECT 'tb_feedback', response_date, loaded_at FROM feedback
UNION ALL
SELECT 'tb_complaint', complaint_date, loaded_at FROM complaints
