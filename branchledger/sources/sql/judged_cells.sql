-- uses: raw_cells
WITH kinds AS (
    SELECT
        *,
        CASE
            WHEN column_name LIKE '%date' THEN 'date'
            WHEN column_name IN (
                'balance', 'cash_balance', 'deposits', 'loans', 'interest_income',
                'interest_expense', 'net_profit', 'asset', 'liabilites', 'investment_amount',
                'amount', 'charges'
            ) THEN 'double'
            WHEN column_name IN (
                'age', 'income', 'risk_weight_percent', 'resolution_time', 'customer_service',
                'banking_products', 'transaction_process', 'digital_banking', 'atm_services',
                'complaints_and_resolution', 'financial_advice', 'security_and_privacy',
                'account_management', 'fees_and_pricing', 'nps'
            ) THEN 'bigint'
        END AS target_type
    FROM raw_cells
)
SELECT
    *,
    text IS NULL OR (target_type = 'double' AND lower(trim(text, ' ')) = 'nan') AS is_missing,
    NOT is_missing AND NOT CASE target_type
        WHEN 'date' THEN regexp_full_match(text, '\d\d?-\d\d?-\d\d')
            AND try_strptime(text, '%d-%m-%y') IS NOT NULL
        WHEN 'double' THEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ELSE regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL
    END AS is_bad
FROM kinds
WHERE target_type IS NOT NULL
