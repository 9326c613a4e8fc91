WITH closed AS (
    SELECT DISTINCT userId AS closed_id FROM stage_page_views WHERE page = 'Close Account'
)
SELECT topic, year, month, day, count(*) AS rows_before, count(closed_id) AS rows_erased,
       count(*) - count(closed_id) AS rows_after
FROM staged_events
LEFT JOIN closed ON userId = closed_id
GROUP BY ALL
