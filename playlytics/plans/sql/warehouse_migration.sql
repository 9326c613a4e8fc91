WITH stored AS (
    SELECT topic, sk, ts, true AS is_copied FROM core_events
    UNION ALL
    SELECT topic, uuid()::VARCHAR, ts, false
    FROM staged_events JOIN load_backlog USING (topic, staged_date)
    WHERE should_load AND staged_date = DATE '2024-02-29'
)
SELECT topic AS table_name, timezone('UTC', ts)::DATE AS event_date,
       count(*) FILTER (is_copied) AS copied_rows, count(*) AS row_count,
       count(DISTINCT sk) AS distinct_keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM stored
GROUP BY ALL
