WITH cells AS (
    SELECT
        *,
        first_value(value) OVER (
            PARTITION BY customer_id, attribute ORDER BY src_row_id
        ) AS kept_value
    FROM tb_customer_account
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (branch_id, employee_id, age_level, occupation, income_level)
    )
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id, attribute, kept_value, count(DISTINCT [value]) AS value_count,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS differing_rows
FROM cells
GROUP BY ALL
HAVING value_count > 1
