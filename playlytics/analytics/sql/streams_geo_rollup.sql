SELECT CASE grouping(t_date, state_code, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
       t_date, state_code, city, count(*) AS streams, count(DISTINCT username) AS listeners,
       sum(listen_duration)::BIGINT AS listen_seconds
FROM (SELECT *, 'US-' || state AS state_code FROM counted_streams)
GROUP BY ROLLUP (t_date, state_code, city)
HAVING streams > 0
