-- The first days of the months that are reported on.
SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS analysis_month
