SELECT * REPLACE (
    CASE WHEN regexp_full_match(investment_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(investment_date, '%d-%m-%y')::DATE END AS investment_date,
    nullif(investment_amount::DOUBLE, 'NaN'::DOUBLE) AS investment_amount,
    risk_weight_percent::BIGINT AS risk_weight_percent
)
FROM tb_risk_weighted_asset
