-- Per order date, how the enriched table over all rows differs from that over the first load.
-- uses: customer_orders
WITH first_load AS (
    WITH
    order_lines AS (FROM order_lines WHERE loaded_at < TIMESTAMP '2025-07-01'),
    order_headers AS (FROM order_headers WHERE loaded_at < TIMESTAMP '2025-07-01'),
    web_sessions AS (FROM web_sessions WHERE loaded_at < TIMESTAMP '2025-07-01'),
    crm_interactions AS (FROM crm_interactions WHERE loaded_at < TIMESTAMP '2025-07-01')
    FROM (${customer_orders})
),
copies AS (
    SELECT * EXCLUDE (early), count(*) FILTER (early) AS before, count(*) FILTER (NOT early) AS after
    FROM (SELECT *, true AS early FROM first_load UNION ALL SELECT *, false FROM customer_orders)
    GROUP BY ALL
)
SELECT
    order_date, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
    sum(greatest(after - before, 0))::BIGINT AS rows_added, sum(greatest(before - after, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY order_date
HAVING bool_or(before != after)
