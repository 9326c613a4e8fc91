WITH views AS (
    SELECT DISTINCT sessionId, ts, itemInSession, page
    FROM stage_page_views
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
), steps AS (
    SELECT lag(page) OVER session AS earlier, page, lead(page) OVER session AS later
    FROM views
    WINDOW session AS (PARTITION BY sessionId ORDER BY ts, itemInSession, page)
), moves AS (
    SELECT earlier AS from_page, page AS to_page FROM steps
    UNION ALL SELECT page, NULL FROM steps WHERE later IS NULL
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves
GROUP BY from_page, to_page
