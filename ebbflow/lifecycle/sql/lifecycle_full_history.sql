-- Counts and state per month and customer when history never expires.
-- uses: sales, analysis_months, state_rule
WITH counted AS (
    SELECT
        analysis_month, customer_cpf,
        count(DISTINCT order_line_id) FILTER (date_diff('month', order_month, analysis_month) >= 24) AS total_hist,
        count(DISTINCT order_line_id) FILTER (date_diff('month', order_month, analysis_month) BETWEEN 1 AND 23)
            AS total_roll,
        count(DISTINCT order_line_id) FILTER (order_month = analysis_month) AS total_curr
    FROM sales
    JOIN analysis_months ON analysis_month >= order_month
    GROUP BY ALL
)
SELECT counted.*, state AS lifecycle_overall
FROM counted
JOIN state_rule ON (has_history, rolling_lines, buys_now) = (total_hist > 0, least(total_roll, 2), total_curr > 0)
