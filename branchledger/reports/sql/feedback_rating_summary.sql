-- uses: feedback
WITH answers AS (
    SELECT branch_id, topic, rating, avg(rating) OVER (PARTITION BY topic) AS bank_mean
    FROM feedback
    UNPIVOT (rating FOR topic IN (
        customer_service, banking_products, transaction_process, digital_banking, atm_services,
        complaints_and_resolution, financial_advice, security_and_privacy, account_management,
        fees_and_pricing
    ))
    WHERE rating BETWEEN 1 AND 5
)
SELECT
    branch_id, topic, count(*) AS answer_count, avg(rating) AS mean_rating,
    avg((rating >= 4)::INT) AS satisfied_share, min(bank_mean) AS bank_mean
FROM answers
GROUP BY ALL
