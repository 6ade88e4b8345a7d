-- uses: branch_comparison
SELECT branch_id, branch_name, count(*) AS year_count
FROM branch_comparison
GROUP BY ALL
