WITH views AS (
    SELECT *, lower(replace(userAgent, '"', '')) AS agent FROM stage_page_views
)
SELECT timezone('UTC', ts)::DATE AS t_date, nullif(trim(split_part(agent, '/', 1), ' '), '') AS app,
       nullif(trim(regexp_extract(agent, '\(([^;)]*)', 1), ' '), '') AS device,
       count(*) AS page_views, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT userId) AS users
FROM views
GROUP BY ALL
