-- Customers who are churned in one modality and active in the other.
-- uses: level_states
SELECT
    analysis_month, customer_cpf, lapsed.dimension_value AS lapsed_modality, other.state AS other_state,
    max(order_date) AS last_lapsed_date
FROM level_states AS lapsed
JOIN level_states AS other USING (analysis_month, customer_cpf, dimension)
JOIN slices USING (analysis_month, customer_cpf)
WHERE dimension = 'modality' AND lapsed.state = 'churned' AND other.state NOT IN ('churned', 'error')
  AND fulfillment_modality = lapsed.dimension_value AND order_line_id IS NOT NULL AND age = 24
GROUP BY ALL
