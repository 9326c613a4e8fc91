SELECT timezone('UTC', event_ts)::DATE AS t_date,
       strftime(timezone('UTC', event_ts), '%H:00:00') AS t_time, count(sk) AS streams
FROM qualified_plays
GROUP BY ALL
