WITH listens AS (
    SELECT event_ts, epoch_us(event_ts)::HUGEINT AS begins,
           begins + listen_duration::HUGEINT * 1000000 AS ends
    FROM core_listens
    WHERE event_ts IS NOT NULL AND listen_duration > 0
), instants AS (
    SELECT i.event_ts, count(*) FILTER (l.begins = i.begins) AS starting, count(*) AS in_progress
    FROM (SELECT DISTINCT event_ts, begins FROM listens) i
    JOIN listens l ON l.begins <= i.begins AND i.begins < l.ends
    GROUP BY ALL
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start,
       sum(starting)::BIGINT AS started, max(in_progress) AS peak,
       first(event_ts ORDER BY in_progress DESC, event_ts) AS peak_ts
FROM instants
GROUP BY ALL
