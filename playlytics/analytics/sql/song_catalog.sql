WITH listens AS (
    SELECT *, count(*) OVER (PARTITION BY artist, song, duration) AS votes
    FROM stage_listens
    WHERE artist IS NOT NULL AND song IS NOT NULL
)
SELECT artist, song,
       first(duration ORDER BY votes DESC, duration) FILTER (duration > 0 AND isfinite(duration))
           AS duration,
       count(*) AS listens, count(DISTINCT userId) AS listeners, min(ts) AS first_heard,
       max(ts) AS last_heard
FROM listens
GROUP BY ALL
