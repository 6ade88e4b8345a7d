SELECT * REPLACE (
    CASE WHEN regexp_full_match(account_open_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(account_open_date, '%d-%m-%y')::DATE END AS account_open_date,
    CASE WHEN regexp_full_match(account_end_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(account_end_date, '%d-%m-%y')::DATE END AS account_end_date,
    nullif(balance::DOUBLE, 'NaN'::DOUBLE) AS balance,
    age::BIGINT AS age,
    income::BIGINT AS income
)
FROM tb_customer_account
