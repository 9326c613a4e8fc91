SELECT timezone('UTC', date_trunc('hour', utc)) AS hour_start, 'US-' || state AS state_code,
       count(*) AS listens, count(*) FILTER (level = 'paid') AS paid_listens
FROM decoded_messages
WHERE topic = 'listen_events'
  AND ts BETWEEN broker_ts - INTERVAL 2 HOUR AND broker_ts + INTERVAL 5 MINUTE
GROUP BY ALL
