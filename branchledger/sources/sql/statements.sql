SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(date, '%d-%m-%y')::DATE END AS date,
    nullif(cash_balance::DOUBLE, 'NaN'::DOUBLE) AS cash_balance,
    nullif(deposits::DOUBLE, 'NaN'::DOUBLE) AS deposits,
    nullif(loans::DOUBLE, 'NaN'::DOUBLE) AS loans,
    nullif(interest_income::DOUBLE, 'NaN'::DOUBLE) AS interest_income,
    nullif(interest_expense::DOUBLE, 'NaN'::DOUBLE) AS interest_expense,
    nullif(net_profit::DOUBLE, 'NaN'::DOUBLE) AS net_profit,
    nullif(asset::DOUBLE, 'NaN'::DOUBLE) AS asset,
    nullif(liabilites::DOUBLE, 'NaN'::DOUBLE) AS liabilites
)
FROM tb_branch_financial_statement
