-- The distribution of the days between a customer's purchases of a product type.
-- uses: sales
WITH gaps AS (
    SELECT
        product_type,
        (order_date - lag(order_date) OVER (PARTITION BY customer_cpf, product_type ORDER BY order_date))::INT AS days
    FROM (SELECT DISTINCT customer_cpf, product_type, order_date FROM sales)
    QUALIFY days IS NOT NULL
)
SELECT
    product_type, count(*) AS gaps, avg(days) AS mean_days, quantile_disc(days, 0.5) AS p50_days,
    quantile_disc(days, 0.9) AS p90_days, quantile_disc(days, 0.99) AS p99_days,
    avg((days > 730)::INT) AS over_730_share
FROM gaps
GROUP BY ALL
