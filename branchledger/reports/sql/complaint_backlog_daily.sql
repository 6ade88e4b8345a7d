-- uses: complaints
WITH ages AS (
    SELECT
        category, resolution_time, unnest((SELECT list(date) FROM tb_dim_date)) AS date,
        complaint_date
    FROM complaints
    WHERE complaint_date IS NOT NULL AND resolution_time >= 0
)
SELECT
    date, category, count(*) FILTER (date = complaint_date) AS opened,
    count(*) FILTER (date - complaint_date = resolution_time) AS resolved,
    count(*) FILTER (date - complaint_date BETWEEN 0 AND resolution_time - 1) AS still_open
FROM ages
GROUP BY ALL
