-- Counts, revenue and overall state per month and customer.
-- uses: level_states
SELECT * EXCLUDE (dimension, dimension_value, state), state AS lifecycle_overall
FROM level_states
WHERE dimension = 'overall'
