SELECT * FROM core_listens WHERE listen_duration / nullif(song_duration, 0) > 0.3
