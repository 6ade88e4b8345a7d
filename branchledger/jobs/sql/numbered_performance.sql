-- uses: scored_pairs, branch_account_totals
SELECT
    row_number() OVER (
        ORDER BY p.branch_id, date NULLS LAST, statement_row_id, investment_row_id
    ) - 1 AS row_no,
    nullif(p.branch_id, '') AS branch_id, date, total_deposit, total_loan, net_interest_margin,
    risk_weighted_asset, risk_classification, capital_adequate_ratio, total_accounts
FROM scored_pairs p
JOIN branch_account_totals USING (branch_id)
