-- Each store's twenty most valuable customers whose last purchase lies in the first quarter of 2024.
-- uses: sales
WITH customers AS (
    SELECT
        customer_cpf, max(order_date) AS last_order_date, sum(amount) AS revenue,
        first(store_name ORDER BY order_date DESC, store_name DESC NULLS LAST) AS store
    FROM sales
    WHERE year(order_date) <= 2025 AND order_line_id IS NOT NULL
    GROUP BY customer_cpf
)
SELECT
    store, row_number() OVER (PARTITION BY store ORDER BY revenue DESC, customer_cpf)::INT AS "position", customer_cpf,
    last_order_date, date_trunc('month', last_order_date + INTERVAL 24 MONTH)::DATE AS churn_month, revenue
FROM customers
WHERE last_order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
QUALIFY "position" <= 20
