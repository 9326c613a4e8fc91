WITH windowed AS (
    SELECT to_timestamp((millis // 900000 - unnest([0, 1, 2, 3])) * 900) AS window_start, artist
    FROM decoded_messages
    WHERE topic = 'listen_events' AND ts IS NOT NULL AND artist IS NOT NULL
), counts AS (
    SELECT window_start, artist, count(*) AS listens FROM windowed GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY listens DESC, artist)::INTEGER
           AS position,
       artist, listens
FROM counts
QUALIFY position <= 5
