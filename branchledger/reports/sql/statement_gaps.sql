-- uses: branch_month_totals
WITH months AS (
    SELECT
        branch_id, make_date(fin_year, fin_month, 1) AS start,
        lag(start) OVER (PARTITION BY branch_id ORDER BY fin_year, fin_month) AS before
    FROM branch_month_totals
)
SELECT
    branch_id, (before + INTERVAL 1 MONTH)::DATE AS first_missing,
    (start - INTERVAL 1 MONTH)::DATE AS last_missing,
    (date_diff('month', before, start) - 1)::INT AS months_missing
FROM months
WHERE months_missing > 0
