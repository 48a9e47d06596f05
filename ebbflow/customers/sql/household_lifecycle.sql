-- Households and their tax ids per month and state.
-- uses: slices, state_rule, customer_identity_groups
WITH counted AS (
    SELECT
        analysis_month, group_id, count(DISTINCT customer_cpf) AS members,
        count(order_line_id) FILTER (age = 24) > 0 AS has_history,
        least(count(DISTINCT order_line_id) FILTER (age BETWEEN 1 AND 23), 2) AS rolling_lines,
        count(order_line_id) FILTER (age = 0) > 0 AS buys_now
    FROM slices
    JOIN customer_identity_groups USING (customer_cpf)
    GROUP BY ALL
)
SELECT analysis_month, state, count(*) AS households, sum(members)::BIGINT AS customers
FROM counted
NATURAL JOIN state_rule
GROUP BY ALL
