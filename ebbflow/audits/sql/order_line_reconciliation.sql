-- Line ids on which billing and order headers disagree.
-- uses: eligible_lines, valid_orders
WITH listed AS (
    SELECT order_line_id, count(DISTINCT order_id) AS orders
    FROM (SELECT order_id, unnest(line_ids) AS order_line_id FROM valid_orders)
    GROUP BY ALL
)
SELECT
    order_line_id,
    CASE
        WHEN orders IS NULL THEN 'no_order'
        WHEN billed IS NULL THEN 'no_line'
        WHEN orders > 1 THEN 'several_orders'
    END AS finding,
    coalesce(billed, 0) AS line_rows, coalesce(orders, 0) AS order_count
FROM (SELECT order_line_id FROM eligible_lines UNION SELECT order_line_id FROM listed)
LEFT JOIN listed USING (order_line_id)
LEFT JOIN (SELECT order_line_id, count(*) AS billed FROM order_lines GROUP BY ALL) USING (order_line_id)
WHERE order_line_id IS NOT NULL AND finding IS NOT NULL
