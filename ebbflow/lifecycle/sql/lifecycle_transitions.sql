-- Customers by their states in two consecutive months.
-- uses: overall_states
WITH counted AS (
    SELECT
        analysis_month, coalesce(before, 'absent') AS from_state, coalesce(lifecycle_overall, 'absent') AS to_state,
        count(*) AS customers
    FROM overall_states
    FULL JOIN (
        SELECT (analysis_month + INTERVAL 1 MONTH)::DATE AS analysis_month, customer_cpf, lifecycle_overall AS before
        FROM overall_states
    ) USING (analysis_month, customer_cpf)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY analysis_month, from_state) AS share
FROM counted
WHERE analysis_month BETWEEN DATE '2022-02-01' AND DATE '2025-12-01'
