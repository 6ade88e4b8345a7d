-- uses: dated_rows
SELECT
    table_name, year(date)::INT AS fin_year, month(date)::INT AS fin_month, count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE > last_day(date) + 10) AS late_rows,
    max(loaded_at) AS last_arrival
FROM dated_rows
WHERE date IS NOT NULL
GROUP BY ALL
