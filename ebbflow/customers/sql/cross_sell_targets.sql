-- Recurring customers with each product type that their current slice lacks.
-- uses: current_states
SELECT customer_cpf, product_type, window_revenue, last_order_date
FROM (SELECT *, unnest(['SUPPLEMENT', 'DEVICE', 'SERVICE']) AS product_type FROM current_states)
ANTI JOIN (SELECT * FROM slices WHERE analysis_month = DATE '2025-12-01') USING (customer_cpf, product_type)
WHERE lifecycle_overall = 'recurring'
