WITH views AS (
    SELECT DISTINCT sessionId, ts, itemInSession, page, artist, song
    FROM stage_page_views
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
), steps AS (
    SELECT *, lead(page) OVER session AS next_page
    FROM views
    WINDOW session AS (PARTITION BY sessionId ORDER BY ts, itemInSession, page, artist, song)
)
SELECT artist, song, count(*) AS plays, count(*) FILTER (next_page = 'Like') AS likes,
       likes / plays AS like_rate
FROM steps
WHERE page = 'Play' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
