-- uses: period_metrics, calendar_period_metrics
SELECT
    branch_id, fin_year, count(*) AS statement_count,
    count(*) FILTER (round(current_year_deposits - year_to_date, 2) <> 0) AS year_to_date_off,
    count(*) FILTER (
        round(coalesce(pre_month_deposits, 0) - coalesce(previous_month, 0), 2) <> 0
    ) AS previous_month_off,
    count(*) FILTER (
        round(pre_year_deposits - coalesce(previous_year, 0), 2) <> 0
    ) AS previous_year_off
FROM period_metrics
JOIN calendar_period_metrics USING (branch_id, fin_year, fin_month)
WHERE measure = 'deposits'
GROUP BY ALL
