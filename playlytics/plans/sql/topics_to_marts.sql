WITH gaps AS (
    SELECT t_date, artist, song, try_cast(floor(duration) AS BIGINT) AS length,
           CASE WHEN userId IS NOT NULL AND sessionId IS NOT NULL
                THEN (lead(millis) OVER session - millis) // 1000 END AS gap
    FROM decoded_messages
    WHERE topic = 'listen_events' AND t_date BETWEEN DATE '2024-03-30' AND DATE '2024-04-05'
    WINDOW session AS (
        PARTITION BY userId, sessionId, t_date ORDER BY ts, itemInSession, artist, song, duration
    )
)
SELECT t_date, song, count(*) AS streams
FROM gaps
WHERE least(length, gap) / nullif(length, 0) > 0.3
GROUP BY t_date, artist, song
