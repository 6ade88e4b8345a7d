-- uses: scored_pairs, branch_account_totals, gold_branch
SELECT branch_id, branch_name, fin_year, total_deposit, total_loan, capital_adequate_ratio
FROM scored_pairs
JOIN branch_account_totals USING (branch_id)
LEFT JOIN gold_branch USING (branch_id)
QUALIFY row_number() OVER (PARTITION BY branch_id, fin_year ORDER BY date, statement_row_id) = 1
