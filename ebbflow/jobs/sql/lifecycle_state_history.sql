-- Every customer's longest runs of months in one state.
-- uses: overall_states
WITH numbered AS (
    SELECT *, 12 * year(analysis_month) + month(analysis_month)
        - row_number() OVER (PARTITION BY customer_cpf, lifecycle_overall ORDER BY analysis_month) AS run
    FROM overall_states
)
SELECT
    customer_cpf, min(analysis_month) AS valid_from, max(analysis_month) AS valid_to, lifecycle_overall,
    count(*)::INT AS months, valid_to = DATE '2025-12-01' AS is_current
FROM numbered
GROUP BY customer_cpf, lifecycle_overall, run
