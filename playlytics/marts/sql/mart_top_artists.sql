SELECT timezone('UTC', event_ts)::DATE AS t_date, artist, count(sk) AS streams
FROM qualified_plays
GROUP BY ALL
ORDER BY streams DESC, t_date, artist
LIMIT 10
