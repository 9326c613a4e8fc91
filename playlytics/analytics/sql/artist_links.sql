-- The artists that share at least two sessions, in both directions.
SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions
FROM session_artists a
JOIN session_artists b ON a.sessionId = b.sessionId AND a.artist <> b.artist
GROUP BY ALL
HAVING shared_sessions >= 2
