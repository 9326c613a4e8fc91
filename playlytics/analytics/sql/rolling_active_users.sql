WITH active AS (
    SELECT DISTINCT timezone('UTC', event_ts)::DATE AS seen, username
    FROM core_listens
    WHERE event_ts IS NOT NULL AND username IS NOT NULL
)
SELECT t_date, count(DISTINCT username) FILTER (seen = t_date) AS daily_users,
       count(DISTINCT username) FILTER (t_date - seen < 7) AS weekly_users,
       count(DISTINCT username) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT seen AS t_date FROM active)
JOIN active ON t_date - seen BETWEEN 0 AND 27
GROUP BY t_date
