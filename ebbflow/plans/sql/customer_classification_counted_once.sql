-- The classification table without pairing: every enriched row keeps its own labels and counts once.
-- uses: labelled_orders
SELECT
    order_month, count(DISTINCT order_line_id) AS total_orders, customer_cpf, gender, customer_birthdate, brand,
    region, store, product_category, payment_method, payment_detail, product_type, fulfillment_modality, age_bracket,
    sum(revenue) AS revenue, sum(unit_volume)::BIGINT AS unit_volume, channel_group, campaign_non_direct,
    order_origin, COLUMNS('^crm_'), analysis_month, COLUMNS('^lifecycle_')
FROM labelled_orders
GROUP BY ALL
