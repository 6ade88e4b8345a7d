-- uses: scored_pairs, branch_account_totals
SELECT * EXCLUDE (
    statement_row_id, investment_row_id, investment_amount, loaded_at, deposits, loans, asset,
    interest_income, total_income
)
FROM scored_pairs
JOIN branch_account_totals USING (branch_id)
