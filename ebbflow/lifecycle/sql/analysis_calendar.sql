-- The analysis months with the bounds and volumes of their slices.
-- uses: slices
SELECT
    analysis_month AS month_start,
    last_day(analysis_month) AS month_end,
    (analysis_month - INTERVAL 23 MONTH)::DATE AS window_start_24m,
    (analysis_month - INTERVAL 24 MONTH)::DATE AS slice_start,
    count(*) FILTER (age = 24) AS hist_rows,
    count(*) FILTER (age BETWEEN 1 AND 23) AS roll_rows,
    count(*) FILTER (age = 0) AS curr_rows,
    count(DISTINCT customer_cpf) AS customers
FROM analysis_months
LEFT JOIN slices USING (analysis_month)
GROUP BY analysis_month
