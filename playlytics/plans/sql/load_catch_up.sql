WITH loaded AS (
    SELECT event_ts, listen_duration, song_duration FROM core_listens
    UNION ALL
    SELECT event_ts, listen_duration, song_duration
    FROM conformed_listens
    JOIN load_backlog USING (staged_date)
    WHERE topic = 'listen_events' AND should_load AND staged_date <= DATE '2024-03-29'
)
SELECT timezone('UTC', event_ts)::DATE AS event_date, count(*) AS row_count,
       coalesce(sum(listen_duration), 0)::BIGINT AS listen_seconds,
       coalesce(sum(song_duration), 0)::BIGINT AS song_seconds
FROM loaded
GROUP BY ALL
