WITH gaps AS (
    SELECT t_date, artist, try_cast(floor(duration) AS BIGINT) AS length,
           CASE WHEN userId IS NOT NULL AND sessionId IS NOT NULL
                THEN (lead(millis) OVER session - millis) // 1000 END AS gap
    FROM decoded_messages
    WHERE topic = 'listen_events' AND ts IS NOT NULL
    WINDOW session AS (
        PARTITION BY userId, sessionId, t_date ORDER BY ts, itemInSession, artist, song, duration
    )
)
SELECT t_date, artist, count(*) AS listens,
       count(*) FILTER (least(length, gap) / nullif(length, 0) > 0.3) AS streams
FROM gaps
GROUP BY ALL
