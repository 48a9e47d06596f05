-- The rows of the three filtered sources by the first check that they fail.
WITH outcomes AS (
    SELECT 'order_lines' AS source, CASE
        WHEN (year(order_date) >= 2022) IS NOT TRUE THEN 'date'
        WHEN (market_segment IN ('B2C', 'PREMIUM')) IS NOT TRUE THEN 'segment'
        WHEN is_excluded IS NOT FALSE THEN 'excluded'
        WHEN (customer_cpf IN ('-2', '-1', '0')) IS NOT FALSE THEN 'customer'
    END AS failed
    FROM order_lines
    UNION ALL
    SELECT 'order_headers', CASE
        WHEN (year(created_at) >= 2022) IS NOT TRUE THEN 'date'
        WHEN (order_status = 'CANCELLED') IS NOT FALSE THEN 'status'
        WHEN (booking_channel IN ('PARTNER_API', 'WHOLESALE')) IS NOT FALSE THEN 'channel'
        WHEN coalesce(fulfilled_product_ids, ordered_product_ids) IS NULL THEN 'no_lines'
    END
    FROM order_headers
    UNION ALL
    SELECT 'web_sessions', CASE WHEN year(event_date) < 2022 THEN 'date' WHEN user_id IS NULL THEN 'customer' END
    FROM web_sessions
)
SELECT
    source, coalesce(failed, 'kept') AS outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM outcomes
GROUP BY source, failed
