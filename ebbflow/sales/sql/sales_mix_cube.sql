-- Customers, revenue and units for all subsets of five dimensions.
-- uses: order_lines_prepared
SELECT
    lpad(bin(grouping(order_year, payment_detail, product_type, fulfillment_modality, age_bracket)), 5, '0')
        AS rolled_up,
    order_year, payment_detail, product_type, fulfillment_modality, age_bracket,
    count(DISTINCT customer_cpf) AS customers, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(unit_volume), 0)::BIGINT AS unit_volume
FROM (SELECT *, year(order_date)::INT AS order_year FROM order_lines_prepared)
GROUP BY CUBE (order_year, payment_detail, product_type, fulfillment_modality, age_bracket)
HAVING count(*) > 0
