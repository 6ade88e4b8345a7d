-- uses: feedback
WITH months AS (
    SELECT
        branch_id, date_trunc('month', response_date) AS start, count(*) AS response_count,
        count(*) FILTER (nps >= 9) AS promoters, count(*) FILTER (nps <= 6) AS detractors
    FROM feedback
    WHERE branch_id IS NOT NULL AND response_date IS NOT NULL AND nps BETWEEN 0 AND 10
    GROUP BY ALL
)
SELECT
    * EXCLUDE (start), year(start)::INT AS fin_year, month(start)::INT AS fin_month,
    100 * (promoters - detractors) / response_count AS nps_score,
    100 * sum(promoters - detractors) OVER recent / sum(response_count) OVER recent AS rolling_score
FROM months
WINDOW recent AS (PARTITION BY branch_id ORDER BY start RANGE INTERVAL 2 MONTHS PRECEDING)
