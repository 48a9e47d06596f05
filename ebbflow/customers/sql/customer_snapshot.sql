-- Every customer's state and totals at the end of 2025.
-- uses: current_states
SELECT
    customer_cpf, coalesce(lifecycle_overall, 'absent') AS lifecycle_overall,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_line_id) AS order_line_count, sum(amount) AS revenue,
    list_sort(list_distinct(list(brand_name))) AS brands,
    first(store_name ORDER BY order_date DESC, store_name DESC NULLS LAST) AS last_store
FROM sales
LEFT JOIN current_states USING (customer_cpf)
WHERE year(order_date) <= 2025
GROUP BY customer_cpf, lifecycle_overall
