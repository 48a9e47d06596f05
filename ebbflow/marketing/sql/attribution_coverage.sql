-- Digital orders per month by what their same-day touch tells.
-- uses: digital_orders, last_touches
SELECT
    date_trunc('month', order_date)::DATE AS order_month, count(*) AS digital_orders,
    count(*) - count(user_id) AS no_session, count(user_id) - count(channel_group) AS no_channel,
    count(channel_group) AS identified, count(channel_group) / count(*) AS identified_share
FROM digital_orders
LEFT JOIN last_touches ON customer_id = user_id AND order_date = attribution_date
GROUP BY ALL
