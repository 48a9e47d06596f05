-- The feed's sales with the attribution that each row states, and with the portions of a line added up.
-- uses: order_csv_ingest
WITH
order_lines AS (SELECT *, NULL::VARCHAR AS cluster_name FROM order_csv_ingest WHERE reject_reason IS NULL),
orders AS (
    SELECT *, order_status != 'CANCELLED' AND booking_channel NOT IN ('PARTNER_API', 'WHOLESALE') AS valid
    FROM (${sales})
)
SELECT
    order_month, order_week, order_date, order_line_id, customer_id, customer_cpf, customer_gender AS gender,
    customer_birthdate, brand_name AS brand, region_name AS region, store_name AS store, product_category,
    payment_method, payment_detail, product_type, fulfillment_modality, age_bracket,
    sum(revenue_amount) AS revenue,
    sum(quantity)::BIGINT AS unit_volume,
    if(valid AND upper(booking_channel) = 'DIGITAL', coalesce(channel_group, 'Unidentified'), NULL) AS channel_group,
    if(valid, campaign_non_direct, NULL) AS campaign_non_direct,
    if(valid AND upper(booking_channel) IN ('DIGITAL', 'CALL_CENTER'), upper(booking_channel), 'IN_STORE')
        AS order_origin,
    NULL::VARCHAR AS crm_journey, NULL::VARCHAR AS crm_channel, NULL::VARCHAR AS crm_interaction_group
FROM orders
GROUP BY ALL
