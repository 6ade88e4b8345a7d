-- uses: branch_month_totals
WITH months AS (
    SELECT
        branch_id, fin_year, fin_month, make_date(fin_year, fin_month, 1) AS start, measure,
        month_total
    FROM branch_month_totals
    UNPIVOT (month_total FOR measure IN (deposits, net_profit, asset, interest_income, loans))
)
SELECT
    branch_id, m.fin_year, m.fin_month, measure, m.month_total,
    sum(o.month_total) FILTER (o.fin_year = m.fin_year AND o.start <= m.start) AS year_to_date,
    sum(o.month_total) FILTER (o.start = m.start - INTERVAL 1 MONTH) AS previous_month,
    sum(o.month_total) FILTER (o.start = m.start - INTERVAL 1 YEAR) AS same_month_last_year,
    sum(o.month_total) FILTER (o.fin_year = m.fin_year - 1) AS previous_year
FROM months m
JOIN months o USING (branch_id, measure)
GROUP BY ALL
