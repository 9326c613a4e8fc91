SELECT DISTINCT sessionId, itemInSession, ts, userId, artist, song
FROM ingest_listens
WHERE ts IS NOT NULL
