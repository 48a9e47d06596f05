-- Visit days per month and channel, and those with a digital order.
-- uses: digital_orders, last_touches
WITH visits AS (
    SELECT
        date_trunc('month', attribution_date)::DATE AS visit_month,
        coalesce(channel_group, 'Unidentified') AS channel_group,
        EXISTS (SELECT 1 FROM digital_orders WHERE customer_id = user_id AND order_date = attribution_date) AS converted
    FROM last_touches
)
SELECT
    visit_month, channel_group, count(*) AS visit_days, count(*) FILTER (converted) AS converted_days,
    avg(converted::INT) AS conversion_rate
FROM visits
GROUP BY ALL
