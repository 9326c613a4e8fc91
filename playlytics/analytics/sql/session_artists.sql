-- Each session with each artist heard in it.
SELECT DISTINCT sessionId, artist
FROM stage_listens
WHERE sessionId IS NOT NULL AND artist IS NOT NULL
