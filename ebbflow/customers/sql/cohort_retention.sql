-- Buyers and revenue so far of every monthly cohort, in each month since its first.
-- uses: sales, analysis_months
SELECT
    cohort_month, date_diff('month', cohort_month, analysis_month)::INT AS months_since,
    count(DISTINCT customer_cpf) AS cohort_size,
    count(DISTINCT customer_cpf) FILTER (order_month = analysis_month) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(amount) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / cohort_size AS revenue_per_customer
FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_cpf) AS cohort_month FROM sales)
JOIN analysis_months ON order_month <= analysis_month
GROUP BY cohort_month, analysis_month
