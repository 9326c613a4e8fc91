WITH views AS (
    SELECT DISTINCT sessionId, itemInSession, ts, page, status, userId
    FROM stage_page_views
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
)
SELECT sessionId, min(ts) AS started, max(ts) AS ended, count(*) AS page_views,
       count(*) FILTER (page = 'Play') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT userId) AS accounts,
       first(page ORDER BY ts, itemInSession, page) AS entry_page,
       last(page ORDER BY ts, itemInSession, page) AS exit_page
FROM views
GROUP BY ALL
