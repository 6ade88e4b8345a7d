-- uses: branch_customer_counts
SELECT * FROM branch_customer_counts
