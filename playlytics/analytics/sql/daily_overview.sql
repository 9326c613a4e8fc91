WITH happenings AS (
    SELECT 'listen' AS kind, event_ts, state, username FROM core_listens
    UNION ALL SELECT 'stream', event_ts, state, username FROM counted_streams
    UNION ALL SELECT 'view', event_ts, state, username FROM core_page_views
    UNION ALL SELECT 'login', registration_ts, state, NULL FROM core_auth
)
SELECT timezone('UTC', event_ts)::DATE AS t_date, 'US-' || state AS state_code,
       count(*) FILTER (kind = 'listen') AS listens, count(*) FILTER (kind = 'stream') AS streams,
       count(*) FILTER (kind = 'view') AS page_views,
       count(*) FILTER (kind = 'login') AS login_attempts, count(DISTINCT username) AS active_users
FROM happenings
GROUP BY ALL
