WITH declared_keys AS (
    SELECT 'listen_events' AS topic, column_name AS field FROM (DESCRIBE stage_listens)
    UNION ALL SELECT 'listen_events', 'sessionid'
    UNION ALL SELECT 'page_view_events', column_name FROM (DESCRIBE stage_page_views)
    UNION ALL SELECT 'auth_events', column_name FROM (DESCRIBE stage_auth)
), sent AS (
    SELECT topic, broker_ts, e.key AS field,
           CASE WHEN regexp_matches(e.value, '^-?\d+$') THEN 'integer'
                WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type = 'DOUBLE' THEN 'float'
                ELSE lower(e.type) END AS json_type
    FROM decoded_messages, json_each(j) e
)
SELECT s.topic, s.field, json_type,
       d.field IS NOT NULL AND s.field NOT IN ('year', 'month', 'day') AS declared,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM sent s
LEFT JOIN declared_keys d ON d.topic = s.topic AND d.field = s.field
GROUP BY ALL
