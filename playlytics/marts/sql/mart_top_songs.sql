SELECT timezone('UTC', event_ts)::DATE AS t_date, song, count(sk) AS streams
FROM qualified_plays
GROUP BY t_date, artist, song
