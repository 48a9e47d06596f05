-- Weekly sales per product type beside earlier weeks.
-- uses: sales
WITH weeks AS (
    SELECT
        order_week, product_type, count(DISTINCT customer_cpf) AS customers, sum(amount) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS unit_volume
    FROM sales
    GROUP BY ALL
)
SELECT
    weeks.*,
    sum(if(weeks.order_week - earlier.order_week = 7, earlier.revenue, 0)) AS previous_revenue,
    sum(if(weeks.order_week - earlier.order_week = 364, earlier.revenue, 0)) AS year_ago_revenue,
    sum(if(weeks.order_week - earlier.order_week BETWEEN 0 AND 21, earlier.revenue, 0)) AS revenue_4_weeks
FROM weeks
JOIN weeks AS earlier USING (product_type)
GROUP BY ALL
