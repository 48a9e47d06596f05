-- Valid digital orders, each once.
-- uses: valid_orders
SELECT DISTINCT order_id, customer_id, order_date
FROM valid_orders
WHERE order_origin = 'DIGITAL'
