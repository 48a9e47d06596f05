-- Sales per day, brand and product type.
-- uses: sales
SELECT
    order_date, brand_name AS brand, product_type, count(*) AS line_rows, sum(amount) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS unit_volume
FROM sales
GROUP BY ALL
