-- Each month's buyers by state, gender and age bracket.
-- uses: overall_states
SELECT
    order_month, lifecycle_overall, customer_gender AS gender, age_bracket,
    count(DISTINCT customer_cpf) AS customers, sum(amount) AS revenue
FROM slices
JOIN overall_states USING (analysis_month, customer_cpf)
WHERE age = 0
GROUP BY ALL
