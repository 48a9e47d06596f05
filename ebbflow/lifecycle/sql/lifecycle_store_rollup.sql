-- Distinct customers per month and state on each level of the store hierarchy.
-- uses: overall_states
SELECT
    analysis_month, lifecycle_overall,
    CASE grouping(region_name, store_name) WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level,
    region_name AS region, store_name AS store, count(DISTINCT customer_cpf) AS customers
FROM slices
JOIN overall_states USING (analysis_month, customer_cpf)
GROUP BY analysis_month, lifecycle_overall, ROLLUP (region_name, store_name)
