-- Customers by their main brands in two successive buying months.
-- uses: sales
WITH main_brands AS (
    SELECT DISTINCT ON (customer_cpf, order_month) customer_cpf, order_month, brand_name
    FROM sales
    WHERE brand_name IS NOT NULL
    GROUP BY customer_cpf, order_month, brand_name
    ORDER BY sum(amount) DESC, brand_name
),
moves AS (
    SELECT later.order_month, earlier.brand_name AS from_brand, later.brand_name AS to_brand, count(*) AS customers
    FROM main_brands AS later
    ASOF JOIN main_brands AS earlier
        ON later.customer_cpf = earlier.customer_cpf AND later.order_month > earlier.order_month
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY order_month, from_brand) AS share
FROM moves
