-- The rows of the stored enriched table.
-- uses: customer_orders
SELECT * FROM customer_orders
