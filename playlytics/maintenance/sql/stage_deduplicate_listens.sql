WITH ranked AS (
    SELECT *, sessionId IS NULL OR itemInSession IS NULL AS alone, count(*) OVER step AS size,
           row_number() OVER (step ORDER BY ts, userId, artist, song, duration) AS place
    FROM stage_listens
    WINDOW step AS (PARTITION BY sessionId, itemInSession)
)
SELECT sessionId, itemInSession, ts, userId, artist, song, duration, if(alone, 1, size) AS copies
FROM ranked
WHERE alone OR place = 1
