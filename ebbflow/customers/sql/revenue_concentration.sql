-- Each year's buyers in twenty tiers by falling spend, with every tier's share of the revenue.
-- uses: sales
WITH spenders AS (
    SELECT year(order_date) AS order_year, customer_cpf, sum(amount) AS spend FROM sales GROUP BY ALL
), ranked AS (
    SELECT *, 20 * (row_number() OVER (own ORDER BY spend DESC, customer_cpf) - 1) // count(*) OVER own + 1 AS tier
    FROM spenders
    WINDOW own AS (PARTITION BY order_year)
), tiers AS (
    SELECT order_year, tier, count(*) AS customers, min(spend) AS lowest_spend, sum(spend) AS revenue
    FROM ranked
    GROUP BY ALL
)
SELECT
    *, revenue::DOUBLE / nullif(sum(revenue) OVER own, 0) AS revenue_share,
    (sum(revenue) OVER (own ORDER BY tier))::DOUBLE / nullif(sum(revenue) OVER own, 0) AS running_share
FROM tiers
WINDOW own AS (PARTITION BY order_year)
