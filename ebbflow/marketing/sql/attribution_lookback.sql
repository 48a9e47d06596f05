-- Digital orders with the latest session of the past 30 days that has a channel.
-- uses: digital_orders
SELECT DISTINCT ON (order_id, customer_id, order_date)
    order_id, customer_id, order_date, coalesce(visit.channel_group, 'Unidentified') AS channel_group,
    campaign_non_direct, (order_date - event_date)::INT AS days_before
FROM digital_orders
LEFT JOIN web_sessions AS visit
    ON user_id = customer_id AND visit.channel_group IS NOT NULL AND event_date BETWEEN order_date - 30 AND order_date
ORDER BY event_date DESC, ga_session_id DESC NULLS LAST, visit.channel_group DESC, campaign_non_direct DESC NULLS LAST
