WITH marked AS (
    SELECT userId, ts, page,
           millis - lag(millis) OVER (PARTITION BY userId ORDER BY ts) > 1800000 AS after_pause
    FROM decoded_messages
    WHERE topic = 'page_view_events' AND userId IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY ts) AS visit
    FROM marked
)
SELECT userId, min(ts) AS started, max(ts) AS ended, count(*) AS page_views,
       count(*) FILTER (page = 'Play') AS plays
FROM numbered
GROUP BY userId, visit
