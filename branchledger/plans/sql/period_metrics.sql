-- uses: statements
WITH dated AS (
    SELECT
        *, year(date)::INT AS fin_year, month(date)::INT AS fin_month,
        branch_id IS NOT NULL AND date IS NOT NULL AS placed
    FROM statements
), summed AS (
    SELECT
        *,
        if(placed, sum(coalesce(deposits, 0)) OVER month, NULL) AS month_deposits,
        if(placed, sum(coalesce(net_profit, 0)) OVER month, NULL) AS month_profit,
        if(placed, sum(coalesce(asset, 0)) OVER month, NULL) AS month_asset,
        if(placed, sum(coalesce(interest_income, 0)) OVER month, NULL) AS month_income,
        if(placed, sum(coalesce(loans, 0)) OVER month, NULL) AS month_loan,
        if(placed, sum(coalesce(deposits, 0)) OVER year, NULL) AS year_deposits,
        if(placed, sum(coalesce(net_profit, 0)) OVER year, NULL) AS year_profit,
        if(placed, sum(coalesce(asset, 0)) OVER year, NULL) AS year_asset,
        if(placed, sum(coalesce(interest_income, 0)) OVER year, NULL) AS year_income,
        if(placed, sum(coalesce(loans, 0)) OVER year, NULL) AS year_loan
    FROM dated
    WINDOW
        month AS (PARTITION BY branch_id, fin_year, fin_month),
        year AS (PARTITION BY branch_id, fin_year)
), figures AS (
    SELECT
        src_row_id, branch_id, date, fin_year, fin_month,
        month_deposits AS current_month_deposits,
        sum(month_deposits) OVER to_date AS current_year_deposits,
        lag(deposits) OVER everything AS pre_month_deposits,
        coalesce(lag(year_deposits, 12) OVER everything, 0) AS pre_year_deposits,
        month_profit AS current_month_profit,
        sum(month_profit) OVER to_date AS current_year_profit,
        lag(net_profit) OVER everything AS pre_month_profit,
        coalesce(lag(year_profit, 12) OVER everything, 0) AS pre_year_profit,
        month_asset AS current_month_asset,
        sum(month_asset) OVER to_date AS current_year_asset,
        lag(asset) OVER everything AS pre_month_asset,
        coalesce(lag(year_asset, 12) OVER everything, 0) AS pre_year_asset,
        month_income AS current_month_income,
        sum(month_income) OVER to_date AS current_year_income,
        lag(interest_income) OVER everything AS pre_month_income,
        coalesce(lag(year_income, 12) OVER everything, 0) AS pre_year_income,
        month_loan AS current_month_loan,
        sum(month_loan) OVER to_date AS current_year_loan,
        lag(loans) OVER everything AS pre_month_loan,
        coalesce(lag(year_loan, 12) OVER everything, 0) AS pre_year_loan
    FROM summed
    WINDOW
        to_date AS (PARTITION BY branch_id, fin_year ORDER BY date, src_row_id),
        everything AS (ORDER BY branch_id NULLS LAST, date NULLS LAST, src_row_id)
)
SELECT
    *,
    current_year_deposits + pre_year_deposits AS total_deposit,
    current_year_profit + pre_year_profit AS net_profit,
    current_year_asset + pre_year_asset AS total_asset,
    current_year_income + pre_year_income AS total_income,
    current_year_loan + pre_year_loan AS total_loan
FROM figures
