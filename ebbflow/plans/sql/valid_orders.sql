-- Retail order records that are not cancelled.
SELECT
    order_id,
    customer_id,
    created_at::DATE AS order_date,
    if(upper(booking_channel) IN ('DIGITAL', 'CALL_CENTER'), upper(booking_channel), 'IN_STORE') AS order_origin,
    string_split(coalesce(fulfilled_product_ids, ordered_product_ids), ';') AS line_ids
FROM order_headers
WHERE year(created_at) >= 2022 AND order_status != 'CANCELLED' AND booking_channel NOT IN ('PARTNER_API', 'WHOLESALE')
