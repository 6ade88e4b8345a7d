-- uses: scored_pairs
SELECT
    statement_row_id, investment_row_id, branch_id, fin_year, fin_month, cash_balance,
    investment_amount, risk_classification
FROM scored_pairs
