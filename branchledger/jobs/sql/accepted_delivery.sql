-- uses: checked_delivery
SELECT * EXCLUDE (copies, bad_columns) REPLACE (
    CASE WHEN regexp_full_match(transaction_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(transaction_date, '%d-%m-%y')::DATE END AS transaction_date,
    nullif(amount::DOUBLE, 'NaN'::DOUBLE) AS amount,
    nullif(charges::DOUBLE, 'NaN'::DOUBLE) AS charges,
    age::BIGINT AS age,
    income::BIGINT AS income
)
FROM checked_delivery
WHERE bad_columns IS NULL
