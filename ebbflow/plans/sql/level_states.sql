-- Counts and state per month and customer: overall, and within each value of the four dimensions.
-- uses: slices, state_rule
WITH by_level AS (
    SELECT
        analysis_month, customer_cpf, order_line_id, order_date, amount, age,
        unnest(['overall', 'brand', 'payment', 'product', 'modality']) AS dimension,
        unnest(['', brand_name, payment_method, product_type, fulfillment_modality]) AS dimension_value
    FROM slices
),
counted AS (
    SELECT
        analysis_month, customer_cpf, dimension, dimension_value,
        count(DISTINCT order_line_id) FILTER (age = 24) AS total_hist,
        count(DISTINCT order_line_id) FILTER (age BETWEEN 1 AND 23) AS total_roll,
        count(DISTINCT order_line_id) FILTER (age = 0) AS total_curr,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        sum(if(age = 0, amount, 0)) AS month_revenue,
        sum(amount) AS window_revenue
    FROM by_level
    WHERE dimension_value IS NOT NULL
    GROUP BY ALL
)
SELECT counted.*, state
FROM counted
JOIN state_rule ON (has_history, rolling_lines, buys_now) = (total_hist > 0, least(total_roll, 2), total_curr > 0)
