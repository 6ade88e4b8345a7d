SELECT * REPLACE (
    CASE WHEN regexp_full_match(response_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(response_date, '%d-%m-%y')::DATE END AS response_date,
    customer_service::BIGINT AS customer_service,
    banking_products::BIGINT AS banking_products,
    transaction_process::BIGINT AS transaction_process,
    digital_banking::BIGINT AS digital_banking,
    atm_services::BIGINT AS atm_services,
    complaints_and_resolution::BIGINT AS complaints_and_resolution,
    financial_advice::BIGINT AS financial_advice,
    security_and_privacy::BIGINT AS security_and_privacy,
    account_management::BIGINT AS account_management,
    fees_and_pricing::BIGINT AS fees_and_pricing,
    nps::BIGINT AS nps
)
FROM tb_feedback
