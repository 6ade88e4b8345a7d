-- uses: scored_pairs, branch_account_totals
SELECT DISTINCT ON (branch_id, fin_year) branch_id, fin_year, date, statement_row_id AS src_row_id
FROM scored_pairs
JOIN branch_account_totals USING (branch_id)
ORDER BY date, statement_row_id
