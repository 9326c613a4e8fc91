SELECT username, t_date, artist,
       (sum(count(*)) OVER (PARTITION BY username, t_date))::BIGINT AS streams,
       count(*) AS artist_streams, count(DISTINCT song) AS songs,
       avg(listen_duration / song_duration) AS mean_ratio
FROM counted_streams
WHERE username IS NOT NULL AND artist IS NOT NULL AND t_date IS NOT NULL
GROUP BY username, t_date, artist
QUALIFY streams >= 10 AND 5 * artist_streams >= 4 * streams
