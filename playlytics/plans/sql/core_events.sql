-- The key and the time of every warehouse row.
SELECT *, timezone('UTC', ts)::DATE AS event_date
FROM (
    SELECT 'listen_events' AS topic, sk, event_ts AS ts FROM core_listens
    UNION ALL SELECT 'page_view_events', sk, event_ts FROM core_page_views
    UNION ALL SELECT 'auth_events', sk, registration_ts FROM core_auth
)
