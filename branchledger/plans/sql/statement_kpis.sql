-- uses: statements, period_metrics, statement_ratios
SELECT
    statements.* EXCLUDE (net_profit),
    period_metrics.* EXCLUDE (src_row_id, branch_id, date),
    net_income, net_interest_margin, loan_to_deposit_ratio
FROM statements
JOIN period_metrics USING (src_row_id)
JOIN statement_ratios USING (src_row_id)
