-- uses: accounts
SELECT
    * EXCLUDE (record_created_datetime, record_modifed_datetime),
    TIMESTAMP '2024-02-01 00:00:00' AS record_created_date_time
FROM accounts
