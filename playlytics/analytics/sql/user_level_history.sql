WITH instants AS (
    SELECT userId, ts, max(lower(level)) AS level
    FROM stage_page_views
    WHERE userId IS NOT NULL AND ts IS NOT NULL AND lower(level) IN ('free', 'paid')
    GROUP BY ALL
), starts AS (
    SELECT *
    FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts)
)
SELECT userId, (row_number() OVER account)::INTEGER AS version, level, ts AS valid_from,
       lead(ts) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW account AS (PARTITION BY userId ORDER BY ts)
