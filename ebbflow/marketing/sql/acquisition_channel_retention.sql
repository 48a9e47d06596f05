-- The first 365 days of customers, by the year, origin and channel of their first purchase.
-- uses: attributed_sales
WITH first_sales AS (
    SELECT DISTINCT ON (customer_cpf) customer_cpf, year(order_date)::INT AS first_year, order_origin, channel_group
    FROM attributed_sales
    ORDER BY order_date, order_line_id NULLS LAST
)
SELECT
    first_year, first_sales.order_origin, first_sales.channel_group, count(DISTINCT customer_cpf) AS customers,
    count(DISTINCT customer_cpf) FILTER (order_date > first_date) AS repeat_customers,
    repeat_customers / customers AS repeat_rate, sum(amount) AS revenue_365
FROM first_sales
JOIN attributed_sales USING (customer_cpf)
WHERE first_year <= 2024 AND order_date - first_date <= 365
GROUP BY 1, 2, 3
