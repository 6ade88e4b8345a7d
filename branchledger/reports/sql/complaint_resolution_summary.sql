-- uses: complaints, gold_branch
WITH grouped AS (
    SELECT
        region, category, count(*) AS complaint_count,
        list_sort(list(resolution_time) FILTER (resolution_time >= 0)) AS days
    FROM complaints
    LEFT JOIN gold_branch USING (branch_id)
    GROUP BY ALL
)
SELECT
    region, category, complaint_count, coalesce(len(days), 0) AS timed_count,
    list_avg(days) AS mean_days, days[(len(days) + 1) // 2] AS median_days,
    days[(9 * len(days) + 9) // 10] AS p90_days
FROM grouped
