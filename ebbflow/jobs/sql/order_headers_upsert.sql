-- The winning record of every order.
SELECT DISTINCT ON (order_id) *
FROM order_headers
ORDER BY
    loaded_at DESC, fulfilled_product_ids DESC NULLS LAST, order_status DESC NULLS LAST,
    booking_channel DESC NULLS LAST, ordered_product_ids DESC NULLS LAST, created_at DESC NULLS LAST,
    customer_id DESC NULLS LAST
