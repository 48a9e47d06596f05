-- Per month and customer, a map from 'dimension:value' to the state within that value.
-- uses: level_states
SELECT analysis_month, customer_cpf, map_from_entries(list((dimension || ':' || dimension_value, state))) AS labels
FROM level_states
GROUP BY ALL
