-- Counts and state per month and customer within each value of the four dimensions.
-- uses: level_states
SELECT analysis_month, customer_cpf, dimension, dimension_value, total_hist, total_roll, total_curr, state
FROM level_states
WHERE dimension != 'overall'
