WITH listens AS (
    SELECT *, count(sk) OVER (PARTITION BY sk) AS key_uses FROM core_listens
)
SELECT timezone('UTC', event_ts)::DATE AS t_date, count(*) AS row_count,
       count(*) FILTER (sk IS NULL) AS null_keys, count(*) FILTER (key_uses > 1) AS repeated_keys,
       count(*) - count(DISTINCT (
           event_ts, artist, song, listen_duration, song_duration, state, city, username,
           user_gender, user_type
       )) AS surplus_events,
       count(*) FILTER (song_duration IS NULL OR song_duration <= 0) AS bad_song_duration,
       count(*) FILTER (
           listen_duration IS NULL OR listen_duration < 0 OR listen_duration > song_duration
       ) AS bad_listen_duration,
       count(*) FILTER (username IS NULL) AS anonymous
FROM listens
GROUP BY ALL
