-- The last month's customers, moved on twelve times at the last year's rates.
-- uses: lifecycle_transitions
WITH RECURSIVE
states AS (SELECT DISTINCT state FROM state_rule),
rates AS (
    SELECT
        from_state, to_state, sum(customers) / 12 AS per_month,
        sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_state) AS rate
    FROM lifecycle_transitions
    WHERE year(analysis_month) = 2025
    GROUP BY from_state, to_state
),
projection (step, state, expected_customers) AS (
    SELECT 0, state, count(customer_cpf)::DOUBLE
    FROM states
    LEFT JOIN overall_states ON lifecycle_overall = state AND analysis_month = DATE '2025-12-01'
    GROUP BY state
    UNION ALL
    SELECT
        step + 1, states.state,
        coalesce(max(inflow.per_month), 0) + coalesce(sum(expected_customers * rates.rate), 0)
    FROM projection
    JOIN states ON step < 12
    LEFT JOIN rates ON rates.from_state = projection.state AND rates.to_state = states.state
    LEFT JOIN rates AS inflow ON inflow.from_state = 'absent' AND inflow.to_state = states.state
    GROUP BY step, states.state
)
SELECT make_date(2026, step, 1) AS forecast_month, state, expected_customers
FROM projection
WHERE step > 0
