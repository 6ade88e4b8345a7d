-- uses: branch_month_totals, transactions, feedback, complaints
WITH finances AS (
    SELECT
        branch_id, fin_year, sum(net_profit) AS net_profit,
        sum(loans) / nullif(sum(deposits), 0) AS loan_to_deposit_ratio
    FROM branch_month_totals GROUP BY ALL
), activity AS (
    SELECT
        branch_id, year(transaction_date)::INT AS fin_year, count(*) AS transaction_count,
        sum(charges) AS charges
    FROM transactions GROUP BY ALL
), opinions AS (
    SELECT
        branch_id, year(response_date)::INT AS fin_year,
        count(*) FILTER (nps BETWEEN 0 AND 10) AS response_count,
        100 * (count(*) FILTER (nps IN (9, 10)) - count(*) FILTER (nps BETWEEN 0 AND 6))
            / nullif(response_count, 0) AS nps_score
    FROM feedback GROUP BY ALL
), grievances AS (
    SELECT branch_id, year(complaint_date)::INT AS fin_year, count(*) AS complaint_count
    FROM complaints GROUP BY ALL
)
SELECT
    branch_id, fin_year, coalesce(net_profit, 0) AS net_profit, loan_to_deposit_ratio,
    coalesce(transaction_count, 0) AS transaction_count, coalesce(charges, 0) AS charges,
    coalesce(response_count, 0) AS response_count, nps_score,
    coalesce(complaint_count, 0) AS complaint_count
FROM finances
FULL JOIN activity USING (branch_id, fin_year)
FULL JOIN opinions USING (branch_id, fin_year)
FULL JOIN grievances USING (branch_id, fin_year)
WHERE branch_id IS NOT NULL AND fin_year IS NOT NULL
