-- Last touches as they are published.
-- uses: last_touches
SELECT * EXCLUDE (ga_session_id), 'APP' AS booking_origin_type
FROM last_touches
