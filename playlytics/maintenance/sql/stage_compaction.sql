-- Holds as long as every day is smaller than the target size.
SELECT year, month, day, count(*) AS row_count, count(DISTINCT sessionId) AS sessions,
       min(ts) AS first_ts, max(ts) AS last_ts, 1::BIGINT AS files
FROM stage_page_views
GROUP BY year, month, day
