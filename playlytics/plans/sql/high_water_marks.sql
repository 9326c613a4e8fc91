SELECT topic, max(event_date) AS max_date
FROM (VALUES ('listen_events'), ('page_view_events'), ('auth_events')) topics (topic)
LEFT JOIN core_events USING (topic)
GROUP BY ALL
