WITH fields AS (
    SELECT 'listen_events' AS topic, column_name AS field FROM (DESCRIBE stage_listens)
    UNION ALL SELECT 'page_view_events', column_name FROM (DESCRIBE stage_page_views)
    UNION ALL SELECT 'auth_events', column_name FROM (DESCRIBE stage_auth)
), texts AS (
    SELECT topic, year, month, day, COLUMNS(* EXCLUDE (topic, year, month, day))::VARCHAR
    FROM staged_events
), cells AS (
    SELECT *
    FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (topic, year, month, day))))
)
SELECT topic, year, month, day, field, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count, count(*) FILTER (cell = '') AS empty_count
FROM cells
JOIN fields USING (topic, field)
GROUP BY ALL
