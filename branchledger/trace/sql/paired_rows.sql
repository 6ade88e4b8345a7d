-- uses: statement_kpis, risk_scored
SELECT
    s.branch_id, s.fin_year, s.fin_month, s.src_row_id AS statement_row_id,
    r.src_row_id AS investment_row_id
FROM statement_kpis s
JOIN risk_scored r
    ON s.branch_id IS NOT DISTINCT FROM r.branch_id
    AND s.fin_year IS NOT DISTINCT FROM r.fin_year
    AND s.fin_month IS NOT DISTINCT FROM r.fin_month
