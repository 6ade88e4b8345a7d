-- uses: dates_as_read
SELECT
    table_name, column_name, year(value)::INT AS fin_year, month(value)::INT AS fin_month,
    sum(row_count)::BIGINT AS row_count
FROM dates_as_read
GROUP BY ALL
