WITH admitted AS (
    SELECT topic, staged_date FROM load_backlog
    WHERE topic = 'listen_events' AND should_load AND staged_date = DATE '2024-02-29'
), stored AS (
    SELECT topic, ts FROM core_events
    UNION ALL SELECT topic, ts FROM staged_events JOIN admitted USING (topic, staged_date)
), listens AS (
    SELECT *, timezone('UTC', event_ts)::DATE AS t_date
    FROM (
        SELECT * FROM core_listens
        UNION ALL BY NAME
        SELECT 'new' AS sk, * FROM conformed_listens JOIN admitted USING (staged_date)
    )
), artist_days AS (
    SELECT t_date, artist, count(sk) AS counted FROM listens
    WHERE listen_duration / nullif(song_duration, 0) > 0.3
    GROUP BY ALL
), viewed AS (
    SELECT 'v_users' AS object_name, t_date, count(DISTINCT username) AS counted
    FROM listens GROUP BY t_date, user_gender, user_type
    UNION ALL
    SELECT unnest(['v_top_songs', 'v_state_activeness', 'v_streams_permutation']), t_date, counted
    FROM artist_days
    UNION ALL
    (SELECT 'v_top_artists', t_date, counted FROM artist_days
     ORDER BY counted DESC, t_date, artist LIMIT 10)
)
SELECT object_name, 'view' AS kind, t_date, sum(counted)::BIGINT AS total FROM viewed GROUP BY ALL
UNION ALL
SELECT topic, 'table', timezone('UTC', ts)::DATE, count(*) FROM stored GROUP BY ALL
