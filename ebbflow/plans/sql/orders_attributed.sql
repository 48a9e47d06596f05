-- The lines that valid orders list, with the order's origin and same-day touch.
-- uses: valid_orders, last_touches
SELECT DISTINCT
    order_date, customer_id, order_id, campaign_non_direct,
    unnest(line_ids) AS product_order_id,
    if(order_origin = 'DIGITAL', 'APP', 'CALL_CENTER') AS booking_origin_type,
    if(order_origin = 'DIGITAL', coalesce(channel_group, 'Unidentified'), NULL) AS channel_group,
    order_origin
FROM valid_orders
LEFT JOIN last_touches ON customer_id = user_id AND order_date = attribution_date
