-- Customers per month and state under three window lengths.
-- uses: slices, state_rule
WITH counted AS (
    SELECT
        window_months, analysis_month, customer_cpf,
        count(order_line_id) FILTER (age = window_months) > 0 AS has_history,
        least(count(DISTINCT order_line_id) FILTER (age > 0 AND age < window_months), 2) AS rolling_lines,
        count(order_line_id) FILTER (age = 0) > 0 AS buys_now
    FROM slices
    JOIN (VALUES (6), (12), (24)) AS windows (window_months) ON age <= window_months
    GROUP BY ALL
)
SELECT window_months, analysis_month, state AS lifecycle_overall, count(*) AS customers
FROM counted
NATURAL JOIN state_rule
GROUP BY ALL
