-- States that differ between the rows loaded by the end of their month and all rows.
-- uses: overall_states
WITH counted AS (
    SELECT
        analysis_month, customer_cpf,
        count(order_line_id) FILTER (age = 24) > 0 AS has_history,
        least(count(DISTINCT order_line_id) FILTER (age BETWEEN 1 AND 23), 2) AS rolling_lines,
        count(order_line_id) FILTER (age = 0) > 0 AS buys_now
    FROM slices
    WHERE loaded_at < analysis_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT analysis_month, customer_cpf, coalesce(state, 'absent') AS published_state, lifecycle_overall AS final_state
FROM overall_states
LEFT JOIN (SELECT * FROM counted NATURAL JOIN state_rule) USING (analysis_month, customer_cpf)
WHERE published_state != final_state
