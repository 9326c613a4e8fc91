SELECT artist, song, count(*) AS listens,
       count(*) FILTER (listen_duration / song_duration <= 0.3) AS skips,
       skips / listens AS skip_rate,
       avg(least(greatest(listen_duration / song_duration, 0), 1)) AS mean_completion
FROM core_listens
WHERE artist IS NOT NULL AND song IS NOT NULL AND listen_duration IS NOT NULL AND song_duration > 0
GROUP BY artist, song
