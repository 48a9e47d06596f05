-- Quintile scores of the customers of 2024 and 2025, by the share of those who are strictly worse.
-- uses: sales
WITH customers AS (
    SELECT
        customer_cpf, (DATE '2025-12-31' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_line_id) AS frequency, sum(amount) AS monetary
    FROM sales
    WHERE year(order_date) IN (2024, 2025)
    GROUP BY customer_cpf
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
