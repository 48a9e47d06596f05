-- Counts, state and purchase dates per month and customer.
-- uses: overall_states
SELECT
    analysis_month, customer_cpf, total_hist, total_roll, total_curr, lifecycle_overall, first_order_date,
    last_order_date
FROM overall_states
