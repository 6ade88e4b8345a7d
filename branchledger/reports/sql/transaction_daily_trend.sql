-- uses: transactions
WITH counted AS (
    SELECT * FROM transactions WHERE transaction_date IN (SELECT date FROM tb_dim_date)
), grid AS (
    SELECT date, is_weekend, unnest((SELECT list(DISTINCT channel) FROM counted)) AS channel
    FROM tb_dim_date
), days AS (
    SELECT
        date, grid.channel, is_weekend, count(src_row_id) AS transaction_count,
        coalesce(sum(abs(amount)), 0) AS volume, coalesce(sum(charges), 0) AS charges
    FROM grid
    LEFT JOIN counted
        ON transaction_date = date AND counted.channel IS NOT DISTINCT FROM grid.channel
    GROUP BY ALL
)
SELECT *, sum(transaction_count) OVER seven_days / 7 AS average_count_7d
FROM days
WINDOW seven_days AS (PARTITION BY channel ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
