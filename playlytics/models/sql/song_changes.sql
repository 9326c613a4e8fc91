-- Each time that a session went from one song to another.
WITH listens AS (
    SELECT DISTINCT sessionId, ts, artist, song
    FROM stage_listens
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song,
       lead(ts) OVER session AS next_ts
FROM listens
WINDOW session AS (PARTITION BY sessionId ORDER BY ts, artist, song)
QUALIFY next_artist <> artist OR next_song <> song
