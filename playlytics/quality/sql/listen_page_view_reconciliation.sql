WITH listens AS (
    SELECT sessionId, itemInSession, min(ts) AS heard
    FROM stage_listens
    WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), plays AS (
    SELECT sessionId, itemInSession, min(ts) AS viewed
    FROM stage_page_views
    WHERE page = 'Play' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT timezone('UTC', least(heard, viewed))::DATE AS t_date,
       count(*) FILTER (heard IS NOT NULL AND viewed IS NOT NULL) AS matched,
       count(*) FILTER (viewed IS NULL) AS listen_only,
       count(*) FILTER (heard IS NULL) AS page_view_only, matched / count(*) AS match_rate
FROM listens
FULL JOIN plays USING (sessionId, itemInSession)
GROUP BY t_date
