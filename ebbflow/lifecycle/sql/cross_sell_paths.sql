-- Recurring customers by a product type of their rolling months and a type that is new to them.
-- uses: overall_states
SELECT analysis_month, known.dimension_value AS from_type, tried.dimension_value AS to_type, count(*) AS customers
FROM level_states AS known
JOIN level_states AS tried USING (analysis_month, customer_cpf, dimension)
JOIN overall_states USING (analysis_month, customer_cpf)
WHERE dimension = 'product' AND lifecycle_overall = 'recurring' AND tried.state = 'new' AND known.total_roll > 0
GROUP BY ALL
