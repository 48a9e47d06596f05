-- Monthly revenue as billed, and weighted by each line's number of CRM interactions.
-- uses: sales
WITH weighted AS (
    SELECT order_month, amount, greatest(1, (
        SELECT count(*) FROM crm_interactions AS crm
        WHERE crm.customer_cpf = sales.customer_cpf AND crm.order_line_id = sales.order_line_id
    )) AS weight
    FROM sales
)
SELECT
    order_month, count(*) AS line_rows, count(*) FILTER (weight > 1) AS multiplied_rows, max(weight) AS max_weight,
    sum(amount) AS revenue, sum(amount * weight) AS enriched_revenue,
    enriched_revenue::DOUBLE / nullif(revenue, 0) AS inflation
FROM weighted
GROUP BY order_month
