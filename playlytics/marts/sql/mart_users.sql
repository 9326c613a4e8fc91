SELECT timezone('UTC', event_ts)::DATE AS t_date, user_gender AS gender, user_type AS type,
       count(DISTINCT username) AS amount
FROM core_listens
GROUP BY ALL
