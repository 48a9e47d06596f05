-- Customers and revenue per month and state, every sale counted once.
-- uses: overall_states
SELECT
    analysis_month, lifecycle_overall, count(*) AS customers, sum(month_revenue) AS month_revenue,
    sum(window_revenue) AS window_revenue
FROM overall_states
GROUP BY ALL
