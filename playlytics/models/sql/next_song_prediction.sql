WITH counts AS (
    SELECT artist, song, next_artist, next_song,
           count(*) FILTER (next_ts < TIMESTAMPTZ '2024-03-23 00:00:00+00') AS train_count,
           count(*) - train_count AS test_count
    FROM song_changes
    GROUP BY artist, song, next_artist, next_song
)
SELECT artist, song,
       row_number() OVER (origin ORDER BY train_count DESC, next_artist, next_song)::INTEGER
           AS position,
       next_artist, next_song, train_count,
       train_count / sum(train_count) OVER origin AS probability,
       test_count
FROM counts
WHERE train_count > 0
WINDOW origin AS (PARTITION BY artist, song)
QUALIFY position <= 5
