-- Sales with the portions of a line added up.
-- uses: sales
SELECT
    order_month, order_week, order_date, order_line_id, customer_id, customer_cpf, customer_gender AS gender,
    customer_birthdate, brand_name AS brand, region_name AS region, store_name AS store, product_category,
    payment_method, payment_detail, product_type, fulfillment_modality, age_bracket,
    sum(revenue_amount) AS revenue,
    sum(quantity)::BIGINT AS unit_volume
FROM sales
GROUP BY ALL
