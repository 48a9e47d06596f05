-- The classification table: the labels of each row, paired with the details of every row of its line.
-- uses: labelled_orders
WITH pairs AS (
    SELECT labelled.* EXCLUDE (order_line_id), partner.* EXCLUDE (analysis_month, customer_cpf)
    FROM (SELECT analysis_month, customer_cpf, order_line_id, COLUMNS('^lifecycle_') FROM labelled_orders) AS labelled
    LEFT JOIN (SELECT * NOT LIKE 'lifecycle%' FROM labelled_orders) AS partner
        USING (analysis_month, customer_cpf, order_line_id)
)
SELECT
    order_month, count(DISTINCT order_line_id) AS total_orders, customer_cpf, gender, customer_birthdate, brand,
    region, store, product_category, payment_method, payment_detail, product_type, fulfillment_modality, age_bracket,
    sum(revenue) AS revenue, sum(unit_volume)::BIGINT AS unit_volume, channel_group, campaign_non_direct,
    order_origin, COLUMNS('^crm_'), analysis_month, COLUMNS('^lifecycle_')
FROM pairs
GROUP BY ALL
