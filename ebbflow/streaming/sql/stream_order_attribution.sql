-- Digital orders with their same-day last touch.
-- uses: digital_orders, last_touches
SELECT digital_orders.*, coalesce(channel_group, 'Unidentified') AS channel_group, campaign_non_direct
FROM digital_orders
LEFT JOIN last_touches ON customer_id = user_id AND order_date = attribution_date
