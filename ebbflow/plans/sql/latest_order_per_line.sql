-- The most recent valid order of every listed line.
-- uses: orders_attributed
SELECT DISTINCT ON (product_order_id)
    product_order_id, order_id, order_date, order_origin, channel_group, campaign_non_direct
FROM orders_attributed
ORDER BY
    order_date DESC, order_id DESC, channel_group DESC NULLS LAST, campaign_non_direct DESC NULLS LAST,
    order_origin DESC
