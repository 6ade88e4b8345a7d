-- uses: complaints
SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS record_created_date_time
FROM complaints
