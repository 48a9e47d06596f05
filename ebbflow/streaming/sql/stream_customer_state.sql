-- Counts and state of every customer in the last month.
-- uses: current_states
SELECT customer_cpf, total_hist, total_roll, total_curr, lifecycle_overall, last_order_date
FROM current_states
