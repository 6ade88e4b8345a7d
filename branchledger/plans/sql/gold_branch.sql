-- uses: silver_staff
SELECT branch_id, branch_name, city, region, division, record_created_date_time
FROM silver_staff
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY src_row_id) = 1
