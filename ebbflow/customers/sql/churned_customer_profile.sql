-- Each month's churned customers by whether they had bought on more than one day.
-- uses: overall_states
WITH churned AS (
    SELECT
        analysis_month, customer_cpf,
        if(min(order_date) = max(order_date) FILTER (order_month <= analysis_month), 'one_time', 'repeat')
            AS buyer_kind,
        sum(amount) FILTER (order_month <= analysis_month) AS past_revenue,
        bool_or(order_month > analysis_month) AS returned
    FROM overall_states
    JOIN sales USING (customer_cpf)
    WHERE lifecycle_overall = 'churned' AND year(order_date) <= 2025
    GROUP BY analysis_month, customer_cpf
)
SELECT
    analysis_month, buyer_kind, count(*) AS customers, sum(past_revenue) AS past_revenue,
    count(*) FILTER (returned) AS returned_customers
FROM churned
GROUP BY ALL
