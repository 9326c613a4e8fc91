-- Every staged row, with the date of its day folder.
SELECT *, try(make_date(year, month, day)) AS staged_date
FROM (
    SELECT 'listen_events' AS topic, * FROM stage_listens
    UNION ALL BY NAME SELECT 'page_view_events' AS topic, * FROM stage_page_views
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM stage_auth
)
