-- uses: transactions
SELECT
    transaction_type, age_band, income_band, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in,
    coalesce(-sum(amount) FILTER (amount < 0), 0) AS money_out, coalesce(sum(charges), 0) AS charges
FROM (
    SELECT
        *, floor(age / 10)::BIGINT * 10 AS age_band,
        floor(income / 25000)::BIGINT * 25000 AS income_band
    FROM transactions
)
GROUP BY transaction_type, CUBE (age_band, income_band)
