-- Counts, revenue and overall state per customer in the last analysis month.
-- uses: overall_states
SELECT * EXCLUDE (analysis_month)
FROM overall_states
WHERE analysis_month = DATE '2025-12-01'
