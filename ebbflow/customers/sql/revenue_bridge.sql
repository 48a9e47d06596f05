-- Customers and their revenue in a year and in the year before, by how they moved between the two.
-- uses: sales, analysis_months
WITH customer_years AS (
    SELECT
        analysis_month, min(year(order_date)) = year(analysis_month) AS is_new,
        sum(amount) FILTER (year(order_date) = year(analysis_month) - 1) AS earlier,
        sum(amount) FILTER (year(order_date) = year(analysis_month)) AS later
    FROM sales, analysis_months
    WHERE month(analysis_month) = 12
        AND analysis_month - INTERVAL 23 MONTH IN (SELECT analysis_month FROM analysis_months)
    GROUP BY analysis_month, customer_cpf
)
SELECT
    analysis_month,
    CASE
        WHEN is_new THEN 'new'
        WHEN earlier IS NULL THEN 'returned'
        WHEN later IS NULL THEN 'lost'
        ELSE ['contracted', 'steady', 'expanded'][2 + sign(later - earlier)]
    END AS movement,
    count(*) AS customers,
    coalesce(sum(earlier), 0) AS previous_revenue,
    coalesce(sum(later), 0) AS revenue,
    revenue - previous_revenue AS revenue_change
FROM customer_years
WHERE coalesce(earlier, later) IS NOT NULL
GROUP BY analysis_month, movement
