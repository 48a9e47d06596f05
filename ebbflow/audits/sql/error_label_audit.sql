-- Sales per month and cause of a missing or 'error' label.
-- uses: sales
WITH causes AS (
    SELECT order_month, customer_cpf, month_rows, unnest([
        if(lower(payment_method) IN ('credit_card', 'store_wallet', 'health_plan'), NULL, 'payment_unknown'),
        if(payment_detail IS NULL, 'plan_missing', NULL),
        if(customer_birthdate IS NULL, 'birthdate_missing', NULL),
        if(customer_birthdate IS NOT NULL AND age_bracket = 'error', 'born_after_order', NULL),
        if(brand_name IS NULL, 'brand_missing', NULL),
        if(order_line_id IS NULL, 'line_id_missing', NULL)
    ]) AS cause
    FROM (SELECT *, count(*) OVER (PARTITION BY order_month) AS month_rows FROM sales)
)
SELECT
    order_month, cause, count(*) AS row_count, count(DISTINCT customer_cpf) AS customers,
    count(*) / max(month_rows) AS share
FROM causes
WHERE cause IS NOT NULL
GROUP BY ALL
