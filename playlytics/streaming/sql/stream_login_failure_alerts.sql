WITH failed AS (
    SELECT DISTINCT sessionId, ts, to_timestamp(millis // 600000 * 600) AS window_start
    FROM decoded_messages
    WHERE topic = 'auth_events' AND NOT success AND sessionId IS NOT NULL AND ts IS NOT NULL
)
SELECT sessionId, window_start, count(*) AS failures, list(ts ORDER BY ts)[5] AS alert_ts,
       max(ts) AS last_ts
FROM failed
GROUP BY ALL
HAVING failures >= 5
