WITH events AS (
    SELECT topic, userId, page, ts, staged_date FROM staged_events
    UNION ALL SELECT topic, userId, page, ts, t_date FROM decoded_messages
), closed AS (
    SELECT userId FROM events WHERE topic = 'page_view_events' AND page = 'Close Account'
)
SELECT topic, timezone('UTC', ts)::DATE AS event_date, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM events ANTI JOIN closed USING (userId)
WHERE staged_date BETWEEN DATE '2024-02-29' AND DATE '2024-04-05'
GROUP BY ALL
