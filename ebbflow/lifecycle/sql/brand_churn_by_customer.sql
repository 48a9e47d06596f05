-- Customers, churned customers and those of them who are active elsewhere, per month and brand.
-- uses: overall_states
SELECT
    analysis_month, dimension_value AS brand, count(*) AS customers,
    count(*) FILTER (state = 'churned') AS churned_customers,
    count(*) FILTER (state = 'churned' AND lifecycle_overall != 'churned') AS still_active,
    100 * churned_customers / customers AS churn_rate_pct
FROM level_states
JOIN overall_states USING (analysis_month, customer_cpf)
WHERE dimension = 'brand'
GROUP BY analysis_month, dimension_value
