-- The last touches over all sessions.
-- uses: last_touches
SELECT * FROM last_touches
