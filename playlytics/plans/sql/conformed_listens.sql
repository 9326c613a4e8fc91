-- The warehouse row of every staged listen, less its random key.
WITH gaps AS (
    SELECT *, try_cast(floor(duration) AS BIGINT) AS length,
           CASE WHEN userId IS NOT NULL AND sessionId IS NOT NULL
                THEN (epoch_us(lead(ts) OVER session) - epoch_us(ts)) // 1000000 END AS gap
    FROM stage_listens
    WINDOW session AS (
        PARTITION BY userId, sessionId, year, month, day
        ORDER BY ts, itemInSession, artist, song, duration, state, city,
                 coalesce(firstName || ' ' || lastName, firstName, lastName), gender, level
    )
)
SELECT ts AS event_ts, artist, song,
       CASE WHEN length IS NOT NULL THEN least(length, gap) END AS listen_duration,
       length AS song_duration, state, city,
       coalesce(firstName || ' ' || lastName, firstName, lastName) AS username,
       gender AS user_gender, level AS user_type, try(make_date(year, month, day)) AS staged_date
FROM gaps
