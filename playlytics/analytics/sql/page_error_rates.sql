SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, page,
       count(*) AS page_views, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       (client_errors + server_errors) / nullif(count(status), 0) AS error_rate,
       count(DISTINCT userId) FILTER (status BETWEEN 400 AND 599) AS affected_users
FROM stage_page_views
WHERE ts IS NOT NULL
GROUP BY hour_start, page
