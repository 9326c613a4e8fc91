SELECT topic AS table_name, event_date, count(*) AS row_count, count(sk) AS keyed_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM core_events
GROUP BY ALL
