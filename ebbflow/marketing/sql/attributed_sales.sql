-- Sales with the origin, channel and campaign of their latest order, and their customer's first date.
-- uses: sales, latest_order_per_line
SELECT
    sales.*, coalesce(order_origin, 'IN_STORE') AS order_origin, channel_group, campaign_non_direct,
    min(sales.order_date) OVER (PARTITION BY customer_cpf) AS first_date
FROM sales
LEFT JOIN latest_order_per_line ON order_line_id = product_order_id
