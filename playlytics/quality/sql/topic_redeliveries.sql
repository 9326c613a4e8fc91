WITH deliveries AS (
    SELECT topic, broker_ts, min(broker_ts) OVER payload AS first_ts,
           row_number() OVER payload AS delivery
    FROM decoded_messages
    WHERE octet_length(value) > 0
    WINDOW payload AS (PARTITION BY topic, value ORDER BY broker_ts)
)
SELECT topic, timezone('UTC', first_ts)::DATE AS arrival_date,
       count(*) FILTER (delivery = 1) AS payloads, count(*) FILTER (delivery = 2) AS redelivered,
       count(*) FILTER (delivery > 1) AS surplus_messages,
       max(epoch_us(broker_ts) // 1000 - epoch_us(first_ts) // 1000) AS max_lag_ms
FROM deliveries
GROUP BY ALL
