-- uses: statements, gold_branch
WITH year_ends AS (
    SELECT branch_id, year(date)::INT AS fin_year, date, deposits, loans
    FROM statements
    WHERE branch_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, fin_year ORDER BY date DESC, src_row_id DESC
    ) = 1
)
SELECT
    y.*, branch_name,
    y.deposits / nullif(before.deposits, 0) - 1 AS deposit_growth,
    y.loans / nullif(before.loans, 0) - 1 AS loan_growth
FROM year_ends y
LEFT JOIN gold_branch USING (branch_id)
LEFT JOIN year_ends before ON before.branch_id = y.branch_id AND before.fin_year = y.fin_year - 1
