-- The highest-ranking session of every signed-in user and day.
SELECT DISTINCT ON (user_id, event_date)
    user_id, event_date AS attribution_date, ga_session_id, channel_group, campaign_non_direct
FROM web_sessions
WHERE year(event_date) >= 2022 AND user_id IS NOT NULL
ORDER BY ga_session_id DESC NULLS LAST, channel_group DESC NULLS LAST, campaign_non_direct DESC NULLS LAST
