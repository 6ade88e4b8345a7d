WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, account_id FROM tb_customer_account WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS partner
    FROM holdings a
    JOIN holdings b USING (account_id)
), reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT reachable.customer_id, partner FROM reachable JOIN links ON links.customer_id = member
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY customer_id
