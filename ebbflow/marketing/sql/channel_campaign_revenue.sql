-- Lines, customers and revenue per month, origin, channel and campaign.
-- uses: attributed_sales
SELECT
    order_month, order_origin, channel_group, campaign_non_direct,
    count(DISTINCT order_line_id) AS line_count, count(DISTINCT customer_cpf) AS customers,
    count(DISTINCT customer_cpf) FILTER (order_date = first_date) AS first_time_customers, sum(amount) AS revenue
FROM attributed_sales
GROUP BY ALL
