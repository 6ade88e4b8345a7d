-- uses: branch_month_totals, gold_branch
WITH profits AS (
    SELECT region, fin_year, branch_id, branch_name, round(sum(net_profit), 2) AS net_profit
    FROM branch_month_totals
    LEFT JOIN gold_branch USING (branch_id)
    GROUP BY ALL
)
SELECT *, (row_number() OVER league)::INT AS "position"
FROM profits
WINDOW league AS (PARTITION BY region, fin_year ORDER BY net_profit DESC, branch_id)
QUALIFY "position" <= 3
