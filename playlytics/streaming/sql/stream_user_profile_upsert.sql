WITH views AS (
    SELECT * FROM stage_page_views UNION ALL BY NAME SELECT * FROM ingest_page_views
)
SELECT userId, min(ts) OVER account AS first_seen, ts AS last_seen,
       count(*) OVER account AS page_views, level, state, city, firstName, lastName, gender
FROM views
WHERE userId IS NOT NULL AND ts IS NOT NULL
WINDOW account AS (PARTITION BY userId)
QUALIFY row_number() OVER (
    account ORDER BY ts DESC, level, state, city, firstName, lastName, gender
) = 1
